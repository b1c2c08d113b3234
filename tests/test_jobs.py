"""Write jobs: reruns, multi-day backfill against day-by-day loads, repair."""

import datetime as dt
import json
import os
import tempfile

from fxpulse.operators.rates import clean_forex_rates, rate_nan_cleanup
from fxpulse.plans import jobs
from tests.fixtures import landed, rate_history

D = dt.date.fromisoformat


def _forex(date, rates_):
    return {"base": "EUR", "date": date, "rates": rates_, "_ingested_at": f"{date}T08:00:00", "_source": "frankfurter"}


def _crypto(btc):
    return {"rates": {"BTC": {"amount": btc, "base": "BTC", "currency": "USD"}}, "base": "USD", "_ingested_at": "2024-01-17T08:00:00"}


# Landed snapshots made up for the tests: a payload that lags its run date,
# a day missing a leg, and a rerun that replaces a partition without EUR/USD.
DOCS = [
    ("frankfurter/2024-01-17.json", _forex("2024-01-17", {"USD": 1.21, "GBP": 0.86, "JPY": 161}), None),
    ("frankfurter/2024-01-18.json", _forex("2024-01-17", {"USD": 1.22, "GBP": 0.87, "JPY": 162}), None),
    ("frankfurter/2024-01-19.json", _forex("2024-01-19", {"USD": 1.23, "JPY": 163}), None),
    ("frankfurter/2024-01-20.json", _forex("2024-01-19", {"GBP": 0.88, "JPY": 164}), None),
    ("frankfurter/2024-01-21.json", _forex("2024-01-20", {"USD": 1.25, "GBP": 0.89, "JPY": 165}), None),
    ("coinbase/2024-01-17.json", _crypto("45000.5"), None),
    ("coinbase/2024-01-18.json", _crypto("46000"), None),
]
RUN_DATES = ["2024-01-17", "2024-01-18", "2024-01-19", "2024-01-20", "2024-01-21"]


def _fresh(spark):
    path = tempfile.mkdtemp(prefix="/tmp/run-") + "/rates"
    jobs.import_rate_history(spark, rate_nan_cleanup(rate_history(spark)), path)
    return path


def test_import_and_load_report_what_they_could_not_use(spark):
    # Unusable rates made up for the test.
    extra = [("EUR/CHF", "EUR", "CHF", text, None, None, D("2024-01-12"), "frankfurter", None, None) for text in ("NaN", "", None)]
    path = tempfile.mkdtemp(prefix="/tmp/run-") + "/rates"
    result = jobs.import_rate_history(spark, rate_history(spark, extra), path)
    assert sorted(r.rate_text for r in result.unusable_rates.collect()) == ["", "NaN"]
    assert result.table.where("currency_pair = 'EUR/CHF' AND rate IS NULL").count() == 3
    docs = landed(spark, [("frankfurter/2024-01-17.json", _forex("2024-01-17", {"USD": 1.21, "GBP": -1, "JPY": None}), None)])
    load = jobs.daily_rates_load(spark, docs, path, "2024-01-17")
    assert {r.entry_key: r.reason for r in load.rejects.collect()} == {"GBP": "not_positive", "JPY": "missing_value"}
    assert load.missing_documents == ["coinbase/2024-01-17.json"]


def test_backfill_reads_previous_rates_without_source(spark):
    extra = [("EUR/CHF", "EUR", "CHF", "0.800000", None, None, D("2024-01-16"), None, None, None)]
    docs = landed(spark, [("frankfurter/2024-01-17.json", _forex("2024-01-17", {"CHF": 0.88}), None)])
    path = tempfile.mkdtemp(prefix="/tmp/run-") + "/rates"
    jobs.import_rate_history(spark, rate_nan_cleanup(rate_history(spark, extra)), path)
    rows = {r.currency_pair: r for r in jobs.daily_rates_backfill(spark, docs, path).collect()}
    assert str(rows["EUR/CHF"].pct_change) == "10.0000"


def test_freshness_run_fails_on_the_first_failed_check(spark):
    import pytest as _pytest

    from fxpulse.plans import reports
    from tests.conftest import tables_dir

    empty = tempfile.mkdtemp(prefix="/tmp/run-")
    rows = reports.freshness_monitor(spark, empty).collect()
    assert [(r.check_name, r.observed, r.passed) for r in rows] == [("raw_table_exists", 0, False)]
    with _pytest.raises(RuntimeError):
        reports.run_freshness_monitor(spark, empty)
    assert os.path.isdir(tables_dir("sf0.01"))
    checks = reports.freshness_monitor(spark, tables_dir("sf0.01")).collect()
    assert [r.check_name for r in checks][0] == "raw_table_exists"
