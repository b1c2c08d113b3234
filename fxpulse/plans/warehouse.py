"""The rate warehouse: one agreed rate per pair and day, and monthly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.functions.numeric import ratio
from fxpulse.sources.table_set import TableSet

SCHEMAS = {
    "daily_rates": "currency_pair string, rate_date date, rate decimal(18,6), month date",
    "monthly_rates": (
        "currency_pair string, month date, open_rate decimal(18,6), close_rate decimal(18,6), high_rate decimal(18,6), "
        "low_rate decimal(18,6), avg_rate decimal(18,6), days bigint"
    ),
}


def rate_warehouse(spark: SparkSession, root: str) -> TableSet:
    """``daily_rates`` and ``monthly_rates`` below ``root``."""
    return TableSet(spark, root, SCHEMAS, dict.fromkeys(SCHEMAS, "month"))


def agreed_rates(table: DataFrame) -> DataFrame:
    """One rate per pair and date from all loads. Rows that a load of snapshots
    wrote (they have no ``id``) stand before exported ones; of several, the
    greatest source. Exported rows stand by transform time, then id."""
    loaded = F.col("id").isNull()
    rank = F.struct(loaded.alias("loaded"), F.when(loaded, F.col("source")).alias("source"), F.when(~loaded, F.col("transformed_at")).alias("at"), "id")
    return (
        table.where(F.col("currency_pair").isNotNull() & F.col("rate_date").isNotNull() & (F.col("rate") > 0))
        .groupBy("currency_pair", "rate_date")
        .agg(F.max_by("rate", rank).alias("rate"))
        .withColumn("month", F.trunc("rate_date", "month"))
    )


def monthly_figures(daily: DataFrame) -> DataFrame:
    """Opening, closing, extreme and mean rate of each pair and month."""
    return daily.groupBy("currency_pair", "month").agg(
        F.min_by("rate", "rate_date").alias("open_rate"),
        F.max_by("rate", "rate_date").alias("close_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        ratio(F.sum("rate"), F.count("rate").cast("decimal(10,0)")).alias("avg_rate"),
        F.count("rate").alias("days"),
    )


def refresh_warehouse(tables: TableSet, rates: DataFrame) -> list:
    """Bring the warehouse up to date with the rate table.

    Months in which any agreed rate is new, different or gone are written again
    in both tables at once; all others stay as they are. Returns those months;
    a rerun finds none.
    """
    daily = agreed_rates(rates).checkpoint()
    stored = tables.read("daily_rates").select(*daily.columns)
    changed = daily.subtract(stored).unionByName(stored.subtract(daily)).select("month").distinct().checkpoint()
    months = sorted(r.month for r in changed.collect())  # one row a month
    if months:
        new = daily.join(F.broadcast(changed), "month", "left_semi")
        tables.write({"daily_rates": new, "monthly_rates": monthly_figures(new)}, emptied=dict.fromkeys(SCHEMAS, changed))
    return months
