"""The command line runs a report into Parquet and the freshness check."""

import tempfile

from fxpulse.__main__ import main
from tests.conftest import tables_dir


def test_report_to_parquet_and_freshness_status(spark):
    out = tempfile.mkdtemp(prefix="/tmp/run-") + "/latest"
    assert main(["--master", "local[2]", "report", "latest_rate_date", tables_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main(["--master", "local[2]", "check-freshness", tempfile.mkdtemp(prefix="/tmp/run-")]) == 1
