"""Read queries over the stored tick tables: series, newest ticks, recent
counts and the write-time timeline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.functions.numeric import coerce_numeric
from fxpulse.functions.times import instant_lit, seconds_between
from fxpulse.operators.rolling import suggest_bucket_seconds
from fxpulse.operators.ticks import TRACKED_COINS
from fxpulse.schemas import ENRICHED_COLUMNS

Instant = dt.datetime | str


def _since(as_of: Instant, minutes: int):
    return instant_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def coin_tick_series(enriched: DataFrame, coin: str, as_of: Instant, minutes: int = 180) -> DataFrame:
    """One coin's ticks with event_time >= as_of - minutes, oldest first."""
    return (
        enriched.where((F.col("coin") == coin) & (F.col("event_time") >= _since(as_of, minutes)))
        .select(*ENRICHED_COLUMNS)
        .orderBy("event_time", "id")
    )


def tick_series_with_fallback(
    enriched: DataFrame,
    as_of: Instant,
    coins: Sequence[str] = TRACKED_COINS,
    minutes: int = 30,
    widen_from: int = 30,
    widen_to: int = 60,
) -> DataFrame:
    """Each coin's series over ``minutes``; a coin with no rows in a
    ``widen_from``-minute lookback gets the ``widen_to``-minute series instead.
    Other lookbacks never widen."""
    if minutes != widen_from:
        return coin_series_many(enriched, coins, as_of, minutes).select(
            F.lit(minutes).alias("lookback_minutes"), *ENRICHED_COLUMNS
        )
    wide = enriched.where(F.col("coin").isin(*coins) & (F.col("event_time") >= _since(as_of, widen_to)))
    narrow_start = _since(as_of, widen_from)
    has_narrow = (
        wide.where(F.col("event_time") >= narrow_start).select("coin").distinct().withColumn("_narrow", F.lit(True))
    )
    tagged = wide.join(has_narrow, "coin", "left").withColumn("_narrow", F.coalesce("_narrow", F.lit(False)))
    return (
        tagged.where(~F.col("_narrow") | (F.col("event_time") >= narrow_start))
        .withColumn("lookback_minutes", F.when(F.col("_narrow"), F.lit(widen_from)).otherwise(F.lit(widen_to)))
        .select("lookback_minutes", *ENRICHED_COLUMNS)
        .orderBy("coin", "event_time", "id")
    )


def coin_series_many(enriched: DataFrame, coins: Sequence[str], as_of: Instant, minutes: int) -> DataFrame:
    return enriched.where(F.col("coin").isin(*coins) & (F.col("event_time") >= _since(as_of, minutes)))


def recent_ticks(enriched: DataFrame, limit: int = 30, coin: str | None = None) -> DataFrame:
    """The newest ``limit`` ticks (greatest event_time, then id), optionally of
    one coin. A top-k: each task keeps its own k before the final merge."""
    rows = enriched if coin is None else enriched.where(F.col("coin") == coin)
    return rows.select(*ENRICHED_COLUMNS).orderBy(F.desc("event_time"), F.desc("id")).limit(limit)


def latest_ticks(enriched: DataFrame, limit: int = 3) -> DataFrame:
    """The newest tick of each coin, then the ``limit`` newest of those.

    A partial aggregate per coin, so a coin with most of the ticks is reduced
    map-side rather than gathered in one task.
    """
    newest = F.max_by(F.struct(*ENRICHED_COLUMNS), F.struct("event_time", "id"))
    return (
        enriched.groupBy("coin")
        .agg(newest.alias("r"))
        .select("r.*")
        .orderBy(F.desc("event_time"), F.desc("id"))
        .limit(limit)
    )


def recent_tick_count(raw: DataFrame, as_of: Instant, minutes: int = 2) -> DataFrame:
    """Raw ticks written strictly after as_of - minutes (the staleness signal)."""
    return raw.agg(F.count_if(F.col("ingested_at") > _since(as_of, minutes)).alias("recent_ticks"))


def recent_coin_stats(enriched: DataFrame, as_of: Instant, minutes: int = 5) -> DataFrame:
    """Per coin, ticks written strictly after as_of - minutes and their mean
    price rounded half up to 2 places."""
    return (
        enriched.where(F.col("processed_at") > _since(as_of, minutes))
        .groupBy("coin")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.round(F.avg("price_usd"), 2).cast("decimal(20,2)").alias("avg_price"),
        )
    )


def ops_timeline(enriched: DataFrame, as_of: Instant, minutes: int = 120) -> DataFrame:
    """Per minute of write time: writes and mean ingest lag in seconds (each
    lag floored at 0), from as_of - minutes on; empty minutes absent."""
    lag = F.greatest(seconds_between(F.col("processed_at"), F.col("event_time")), F.lit(0.0))
    return (
        enriched.where(F.col("processed_at") >= _since(as_of, minutes))
        .groupBy(F.date_trunc("minute", F.col("processed_at")).alias("minute"))
        .agg(F.avg(lag).alias("ingest_lag_s"), F.count(F.lit(1)).alias("writes_per_min"))
        .orderBy("minute")
    )


def freshness_pulse(enriched: DataFrame, as_of: Instant, minutes: int = 360) -> DataFrame:
    """``ops_timeline`` with a row for every minute, from the window's start to
    ``as_of`` or the last write, whichever is later. Silent minutes and values
    that are no finite numbers are 0."""
    timeline = ops_timeline(enriched, as_of, minutes)
    minute = lambda at: F.date_trunc("minute", at)
    ends = timeline.agg(F.greatest(F.max("minute"), minute(instant_lit(as_of))).alias("_end"))
    every = F.sequence(minute(_since(as_of, minutes)), F.col("_end"), F.expr("interval 1 minute"))
    joined = ends.select(F.explode(every).alias("minute")).join(timeline, "minute", "left")
    filled = coerce_numeric(joined, ["ingest_lag_s", "writes_per_min"], fill=0)
    return filled.select("minute", "ingest_lag_s", F.col("writes_per_min").cast("long").alias("writes_per_min")).orderBy("minute")


def stale_stream_coins(raw: DataFrame, as_of: Instant, minutes: int = 2, coins: Sequence[str] = TRACKED_COINS) -> DataFrame:
    """Tracked coins without a tick written after as_of - ``minutes``, with
    their last write and its age in seconds (null for coins never written)."""
    tracked = raw.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, coins))).alias("coin"))
    last = raw.where(F.col("coin").isin(*coins)).groupBy("coin").agg(F.max("ingested_at").alias("last_write"))
    fresh = F.coalesce(F.col("last_write") > _since(as_of, minutes), F.lit(False))
    return tracked.join(last, "coin", "left").where(~fresh).withColumn("age_s", seconds_between(instant_lit(as_of), F.col("last_write")))


def tick_feed_gaps(
    ticks: DataFrame, min_gap_seconds: int = 120, bucket_seconds: int | None = None, order: Sequence[str] = ("id",)
) -> DataFrame:
    """Stretches of event time longer than ``min_gap_seconds`` between a coin's
    consecutive ticks (coins by exact text): feed outages.

    Consecutive ticks within a time bucket come from a ``lead`` inside
    (coin, bucket); a gap that spans buckets runs from a bucket's last tick to
    the first tick of the coin's next non-empty bucket, read off the small
    per-bucket summary. No step orders a whole coin in one task. The bucket
    width is sized from the data unless given.
    """
    if bucket_seconds is None:
        bucket_seconds = suggest_bucket_seconds(ticks, "event_time", 60)
    t = F.unix_micros("event_time")
    bucket_us = bucket_seconds * 1_000_000
    min_gap_us = min_gap_seconds * 1_000_000
    keyed = ticks.select("coin", "event_time", *order).withColumn("_t", t).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(bucket_us)).cast("long")
    )
    inside = Window.partitionBy("coin", "_b").orderBy("_t", *order)
    within = (
        keyed.withColumn("_next", F.lead("event_time").over(inside))
        .where(F.col("_next").isNotNull())
        .select("coin", F.col("event_time").alias("gap_start"), F.col("_next").alias("gap_end"))
    )
    across = (
        keyed.groupBy("coin", "_b")
        .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
        .withColumn("_next_first", F.lead("_first").over(Window.partitionBy("coin").orderBy("_b")))
        .where(F.col("_next_first").isNotNull())
        .select("coin", F.col("_last").alias("gap_start"), F.col("_next_first").alias("gap_end"))
    )
    gaps = within.unionByName(across)
    length_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(length_us > F.lit(min_gap_us)).withColumn("gap_seconds", length_us / F.lit(1_000_000.0))


def tick_rows_consistency(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per coin and minute of event time, raw and enriched rows when their
    counts differ (the enriched writer started later and missed writes).

    Two partial aggregates meet in one full outer join on (coin, minute).
    """
    def per_minute(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("coin", F.date_trunc("minute", "event_time").alias("minute")).agg(
            F.count(F.lit(1)).alias(name)
        )

    joined = per_minute(raw, "raw_rows").join(per_minute(enriched, "enriched_rows"), ["coin", "minute"], "full")
    return (
        joined.select(
            "coin",
            "minute",
            F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
            F.coalesce("enriched_rows", F.lit(0)).alias("enriched_rows"),
        )
        .withColumn("difference", F.col("raw_rows") - F.col("enriched_rows"))
        .where(F.col("difference") != 0)
    )
