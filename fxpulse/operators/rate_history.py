"""Stored daily rates over time: right changes, gaps, versions and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.functions.numeric import decimal_from_text
from fxpulse.operators.rates import CRYPTO_QUOTE, CRYPTO_SOURCE, daily_rate_change
from fxpulse.operators.ticks import spot_amounts

RATE_KEY = ["currency_pair", "rate_date", "source"]


def checked_changes(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` of the typed rate ``table`` with ``new_prev_rate`` and
    ``new_pct_change``, the values that the pair's rate of the day before gives.
    Without such a rate, or without a rate of its own, a row keeps what it has."""
    old = {"prev_rate": "old_prev_rate", "pct_change": "old_pct_change"}
    known = F.col("prev_rate").isNotNull() & F.col("rate").isNotNull()
    return (
        daily_rate_change(rows.withColumnsRenamed(old), table)
        .withColumn("new_prev_rate", F.when(known, F.col("prev_rate")).otherwise(F.col("old_prev_rate")))
        .withColumn("new_pct_change", F.when(known, F.col("pct_change")).otherwise(F.col("old_pct_change")))
        .drop("prev_rate", "pct_change")
    )


def wrong_changes(table: DataFrame) -> DataFrame:
    """Rows of the typed rate table whose stored previous rate or change is not
    the right one, with the old and the right values."""
    right = F.col("old_prev_rate").eqNullSafe(F.col("new_prev_rate")) & F.col("old_pct_change").eqNullSafe(F.col("new_pct_change"))
    return checked_changes(table, table).where(~right)


def missing_coin_rates(responses: DataFrame, table: DataFrame) -> DataFrame:
    """Rates that raw price responses hold for coins and UTC days on which the
    typed rate table has none above 0, from any source.

    The day's latest response with an amount that is above 0 after rounding
    counts; later ones without such an amount don't hide it.
    """
    amounts = spot_amounts(responses).withColumn("rate", decimal_from_text(F.col("amount"))).where("rate > 0")
    daily = (
        amounts.groupBy("coin", F.to_date("requested_at").alias("rate_date"))
        .agg(F.max(F.struct("requested_at", "response_id", "rate")).alias("last"))
        .select(
            F.concat("coin", F.lit(f"/{CRYPTO_QUOTE}")).alias("currency_pair"),
            F.col("coin").alias("base"),
            F.lit(CRYPTO_QUOTE).alias("quote"),
            "last.rate",
            "rate_date",
            F.lit(CRYPTO_SOURCE).alias("source"),
            F.col("last.requested_at").cast("timestamp_ntz").alias("ingested_at"),
        )
    )
    return daily.join(table.where("rate > 0").select("currency_pair", "rate_date"), ["currency_pair", "rate_date"], "left_anti").select(*daily.columns)


def rate_versions(loads: DataFrame) -> DataFrame:
    """Every version of each (pair, date, source) and the time it held.

    Loads follow each other by ``transformed_at``, an unknown time first; of
    loads at one time the greatest id counts. A load that brings the same rate
    and change goes on with the version before it. ``valid_to`` is null for the
    version that still holds. Loads with a null in the key are left out.
    """
    in_time = Window.partitionBy(*RATE_KEY).orderBy(F.col("transformed_at").asc_nulls_first())
    values = F.struct("rate", "pct_change")
    return (
        loads.dropna(subset=RATE_KEY)
        .groupBy(*RATE_KEY, "transformed_at")
        .agg(F.max(F.struct("id", "rate", "pct_change")).alias("load"))
        .select(*RATE_KEY, "load.rate", "load.pct_change", "transformed_at")
        .withColumn("_before", F.lag(values).over(in_time))
        .where(~values.eqNullSafe(F.col("_before")))
        .select(
            *RATE_KEY,
            F.row_number().over(in_time).alias("version"),
            "rate",
            "pct_change",
            F.col("transformed_at").alias("valid_from"),
            F.lead("transformed_at").over(in_time).alias("valid_to"),
        )
    )


def compare_rates(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """How far two rate tables agree, by pair, source and month: dates with a
    rate on both sides or on one, and the greatest difference in percent of the
    stored rate. Rows without a rate above 0 or with a null in the key are left
    out; of repeated loads the last one stands."""

    def standing(table: DataFrame, name: str) -> DataFrame:
        usable = table.where("rate > 0").dropna(subset=RATE_KEY)
        return usable.groupBy(*RATE_KEY).agg(F.max_by("rate", F.struct("transformed_at", "id")).alias(name))

    ours, theirs = F.col("_rebuilt"), F.col("_stored")
    return (
        standing(rebuilt, "_rebuilt")
        .join(standing(stored, "_stored"), RATE_KEY, "full")
        .groupBy("currency_pair", "source", F.trunc("rate_date", "month").alias("month"))
        .agg(
            F.count_if(ours.isNotNull() & theirs.isNotNull()).alias("both_days"),
            F.count_if(theirs.isNull()).alias("rebuilt_only_days"),
            F.count_if(ours.isNull()).alias("stored_only_days"),
            F.max(F.abs(ours - theirs).cast("double") / theirs.cast("double") * 100).alias("max_diff_pct"),
        )
    )
