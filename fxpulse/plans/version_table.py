"""The stored versions of daily rates.

The rate table keeps only what the last load of a day brought. The log of loads
here keeps all of them, so that versions stay right when a load arrives late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.operators.rate_history import RATE_KEY, rate_versions
from fxpulse.sources.table_set import TableSet

KEY = "currency_pair string, rate_date date, source string"
SCHEMAS = {
    "rate_loads": f"{KEY}, id bigint, rate decimal(18,6), pct_change decimal(10,4), transformed_at timestamp_ntz, month date",
    "rate_versions": (
        f"{KEY}, version int, rate decimal(18,6), pct_change decimal(10,4), valid_from timestamp_ntz, valid_to timestamp_ntz, month date"
    ),
}


def version_tables(spark: SparkSession, root: str) -> TableSet:
    """``rate_loads`` and ``rate_versions`` below ``root``."""
    return TableSet(spark, root, SCHEMAS, dict.fromkeys(SCHEMAS, "month"))


def add_loads(tables: TableSet, rates: DataFrame) -> int:
    """Bring the versions up to date with rows of the typed rate table, and
    return how many of them were new.

    Months with new rows are written again, in which a new rate closes the
    version that it replaces; nothing else changes, and known rows change nothing.
    """
    known = tables.read("rate_loads")
    given = rates.dropna(subset=RATE_KEY).withColumn("month", F.trunc("rate_date", "month")).select(*known.columns)
    new = given.subtract(known).checkpoint()
    if added := new.count():
        loads = known.join(new.select("month").distinct(), "month", "left_semi").select(*known.columns).unionByName(new).checkpoint()
        tables.write({"rate_loads": loads, "rate_versions": rate_versions(loads).withColumn("month", F.trunc("rate_date", "month"))})
    return added
