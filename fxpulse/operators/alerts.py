"""Alerts for stretches of time in which a coin strays from its trailing mean.

Unusual ticks are summed up in slots as long as the allowed gap. Ticks of one
slot always belong together, and slots of several sets of ticks merge, so late
ticks are easy to add; alerts follow from the few slots whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = (
    "coin string, slot bigint, started_at timestamp, ended_at timestamp, ticks bigint, "
    "high decimal(10,4), low decimal(10,4), day date"
)


def _merged() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("ticks").alias("ticks"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    ]


def merge_slots(slots: DataFrame) -> DataFrame:
    """One row per coin and slot from any number of partial ones."""
    return slots.groupBy("coin", "slot", "day").agg(*_merged())


def unusual_slots(enriched: DataFrame, threshold_pct: float = 0.1, gap_seconds: int = 300) -> DataFrame:
    """Slots of the ticks at least ``threshold_pct`` percent from their mean."""
    slot = F.floor(F.unix_seconds("event_time") / F.lit(gap_seconds))
    return merge_slots(
        enriched.where(F.abs("pct_from_vwap") >= F.lit(threshold_pct).cast("decimal(10,4)")).select(
            "coin",
            slot.alias("slot"),
            F.to_date(F.timestamp_seconds(slot * gap_seconds)).alias("day"),
            F.col("event_time").alias("started_at"),
            F.col("event_time").alias("ended_at"),
            F.lit(1).cast("long").alias("ticks"),
            F.col("pct_from_vwap").alias("high"),
            F.col("pct_from_vwap").alias("low"),
        )
    )


def price_alerts(slots: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """One row per alert: unusual ticks of a coin that each come at most
    ``gap_seconds`` after the one before.

    A coin has at most one slot per gap of time, however many ticks, so the
    window over a coin stays small.
    """
    by_time = Window.partitionBy("coin").orderBy("slot")
    apart = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_time)) > gap_seconds * 1_000_000
    numbered = slots.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("long")).withColumn("_alert", F.sum("_new").over(by_time))
    peak = F.when(F.abs("high") >= F.abs("low"), F.col("high")).otherwise(F.col("low"))
    return numbered.groupBy("coin", "_alert").agg(*_merged()).select("coin", "started_at", "ended_at", "ticks", peak.alias("peak_pct"))
