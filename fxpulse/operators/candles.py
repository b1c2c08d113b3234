"""Price candles per minute, hour and day that later ticks can still change.

A candle in the making keeps the whole key of its first and last tick, so
candles of two sets of ticks merge into those of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["coin", "span", "start"]
_TICK = "struct<event_time:timestamp,broker_time:timestamp,kafka_partition:int,kafka_offset:bigint,price_usd:decimal(18,6)>"
CANDLE_PARTS = (
    f"coin string, span string, start timestamp, first {_TICK}, last {_TICK}, "
    "high decimal(18,6), low decimal(18,6), ticks bigint, day date"
)


def merge_candles(parts: DataFrame) -> DataFrame:
    """One row per candle from any number of partial ones."""
    return parts.groupBy(*KEY).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("ticks").alias("ticks"),
        F.to_date("start").alias("day"),
    )


def candle_parts(ticks: DataFrame) -> DataFrame:
    """Partial candles of raw ticks with their arrival (``broker_time``,
    ``kafka_partition``, ``kafka_offset``). Ticks without a price only count.
    Hours and days are made from minutes, not again from ticks."""
    priced = F.when(
        F.col("price_usd").isNotNull(), F.struct("event_time", "broker_time", "kafka_partition", "kafka_offset", "price_usd")
    )
    single = ticks.select(
        "coin",
        F.lit("minute").alias("span"),
        F.date_trunc("minute", "event_time").alias("start"),
        priced.alias("first"),
        priced.alias("last"),
        F.col("price_usd").alias("high"),
        F.col("price_usd").alias("low"),
        F.lit(1).cast("long").alias("ticks"),
    )
    minutes = merge_candles(single)
    spans = F.explode(F.array(*[F.struct(F.lit(x).alias("span"), F.date_trunc(x, "start").alias("start")) for x in ("minute", "hour", "day")]))
    return merge_candles(minutes.withColumn("_at", spans).withColumns({"span": F.col("_at.span"), "start": F.col("_at.start")}))


def finished_candles(parts: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price of merged candles."""
    return parts.select(*KEY, F.col("first.price_usd").alias("open"), "high", "low", F.col("last.price_usd").alias("close"), "ticks")
