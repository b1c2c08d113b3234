"""Trailing mean price per coin and each tick's deviation from it.

Two definitions exist and both are built here without a per-coin serial pass,
so a coin holding a large share of all ticks is still spread over many tasks:

* Event-time frame: for tick t, the ticks of its coin with event time in
  [t - window, t] that come at or before t in (event time, arrival) order.
* Arrival buffer (what a live consumer with a FIFO buffer computes): ticks are
  taken in arrival order; before appending t, ticks are removed from the
  buffer's front while the front is older than t - window. A late tick is
  averaged with newer ones and may stay past its expiry.

Both partition a coin by time bucket. For the event-time frame each bucket
also receives copies of the previous bucket's last ``window`` of ticks, so
every frame lies inside one partition; the copies are dropped afterwards.

For the arrival buffer, number ticks 0, 1, ... in arrival order. The buffer
after tick i holds ticks j_i..i, and j_i = max over m <= i of first_m, where
first_m is the earliest-arriving tick of the coin with event time
>= event_time_m - window. (The FIFO pointer only moves forward, and it stops
at m's threshold exactly at that earliest tick unless an earlier step already
moved it further.) first_m is a suffix minimum in event-time order and j_i a
running maximum in arrival order; both are two-level scans: a window inside
each (coin, bucket) plus a scan over the small per-bucket summary. The buffer
sum is a difference of running sums, looked up by a join on (coin, j_i).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.functions.numeric import fit, pct_change
from fxpulse.functions.times import micros
from fxpulse.schemas import PRICE

MICROS = 1_000_000
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKET_SECONDS = 86_400


def suggest_bucket_seconds(
    ticks: DataFrame,
    time_col: str,
    window_seconds: int,
    key: str = "coin",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> int:
    """Bucket width giving the densest key about ``rows_per_bucket`` ticks per
    bucket, never narrower than the window nor wider than a day.

    One aggregate pass; only a single row (the highest ticks-per-second of any
    key) reaches the driver, however many keys there are.
    """
    t = F.unix_micros(F.col(time_col)) / F.lit(MICROS)
    per_key = ticks.groupBy(key).agg(F.count(F.lit(1)).alias("n"), (F.max(t) - F.min(t)).alias("span"))
    row = per_key.agg(F.max(F.col("n") / F.greatest(F.col("span"), F.lit(1.0))).alias("density")).first()
    density = row["density"] if row and row["density"] else 0.0
    if density <= 0:
        return max(window_seconds, 900)
    return int(min(max(rows_per_bucket / density, window_seconds), max(MAX_BUCKET_SECONDS, window_seconds)))


def _with_event_buckets(ticks: DataFrame, event: str, window_us: int, bucket_us: int) -> DataFrame:
    """Add event micros, home bucket and one copy in the next bucket for ticks
    in the last ``window`` of their bucket (``_copy`` marks the copies)."""
    t = micros(F.col(event))
    home = F.floor(t / F.lit(bucket_us)).cast("long")
    tail = t >= (home + 1) * F.lit(bucket_us) - F.lit(window_us)
    buckets = F.when(tail, F.array(home, home + 1)).otherwise(F.array(home))
    return (
        ticks.withColumn("_t", t)
        .withColumn("_home", home)
        .withColumn("_bucket", F.explode(buckets))
        .withColumn("_copy", F.col("_bucket") != F.col("_home"))
    )


def _mean_and_deviation(df: DataFrame, price: str, total: Column, count: Column) -> DataFrame:
    mean = F.when(count >= 2, fit(total / count, PRICE))
    return df.withColumn("vwap_1min", mean).withColumn("pct_from_vwap", pct_change(F.col(price), F.col("vwap_1min")))


def trailing_mean_event_time(
    ticks: DataFrame,
    arrival: Sequence[str],
    key: str = "coin",
    price: str = "price_usd",
    event: str = "event_time",
    window_seconds: int = 60,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Add ``vwap_1min`` (event-time frame mean, 6 places, null below 2 ticks)
    and ``pct_from_vwap`` (deviation from the rounded mean, 4 places).

    ``arrival`` orders ticks with equal event time: a tick does not see an
    equal-time tick that arrives later. ``bucket_seconds`` defaults to a width
    sized from the data (see ``suggest_bucket_seconds``).
    """
    if bucket_seconds is None:
        bucket_seconds = suggest_bucket_seconds(ticks, event, window_seconds, key)
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    window_us = window_seconds * MICROS
    spread = _with_event_buckets(ticks, event, window_us, bucket_seconds * MICROS)
    part = [key, "_bucket"]
    upto_me = (
        Window.partitionBy(*part)
        .orderBy("_t", *arrival)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    too_old = Window.partitionBy(*part).orderBy("_t").rangeBetween(Window.unboundedPreceding, -(window_us + 1))
    p = F.col(price)
    # Emitted together, the four aggregates form one Window per frame spec,
    # and the two specs share the partitioning and the sort prefix.
    framed = spread.withColumns(
        {
            "_s_all": F.sum(p).over(upto_me),
            "_n_all": F.count(p).over(upto_me),
            "_s_old": F.sum(p).over(too_old),
            "_n_old": F.count(p).over(too_old),
        }
    ).where(~F.col("_copy"))
    total = F.col("_s_all") - F.coalesce(F.col("_s_old"), F.lit(0))
    count = F.col("_n_all") - F.coalesce(F.col("_n_old"), F.lit(0))
    out = _mean_and_deviation(framed, price, total, count)
    return out.drop("_t", "_home", "_bucket", "_copy", "_s_all", "_n_all", "_s_old", "_n_old")


def trailing_mean_arrival_buffer(
    ticks: DataFrame,
    arrival: Sequence[str],
    arrival_bucket: Column,
    key: str = "coin",
    price: str = "price_usd",
    event: str = "event_time",
    window_seconds: int = 60,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Add ``vwap_1min`` and ``pct_from_vwap`` by the FIFO buffer rule.

    ``arrival`` must order a coin's ticks uniquely; ``arrival_bucket`` must be
    non-decreasing in that order (for example a bucket of the broker time or
    of a load id). ``bucket_seconds`` (event-time buckets) defaults to a width
    sized from the data.
    """
    if bucket_seconds is None:
        bucket_seconds = suggest_bucket_seconds(ticks, event, window_seconds, key)
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    window_us = window_seconds * MICROS
    arr = F.struct(*[F.col(c) for c in arrival])
    base = ticks.withColumn("_arr", arr).withColumn("_ab", arrival_bucket)

    # first_m: earliest arrival among ticks with event time >= t_m - window.
    # Every branch below starts after a shuffle, so Spark reuses the shuffle
    # output instead of recomputing the input once per branch.
    spread = _with_event_buckets(base, event, window_us, bucket_seconds * MICROS)
    # Ticks with event time >= t - window, written in descending time so the
    # frame only grows (unbounded preceding to ``window`` following) and is
    # maintained incrementally; the ascending form [t - window, unbounded
    # following] would be recomputed for every row.
    from_threshold = (
        Window.partitionBy(key, "_bucket").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, window_us)
    )
    local_first = spread.withColumn("_first_local", F.min("_arr").over(from_threshold)).where(~F.col("_copy"))
    later_buckets = (
        local_first.groupBy(key, "_bucket")
        .agg(F.min("_arr").alias("_bucket_first"))
        .withColumn(
            "_later_first",
            F.min("_bucket_first").over(
                Window.partitionBy(key).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_bucket_first")
    )
    with_first = (
        local_first.join(later_buckets, [key, "_bucket"], "left")
        .withColumn("_first", F.least("_first_local", "_later_first"))
        .drop("_t", "_home", "_bucket", "_copy", "_first_local", "_later_first")
    )

    # j_i, running sums and counts in arrival order. Prices are positive, so a
    # bucket's totals are the maxima of its running values.
    in_bucket = Window.partitionBy(key, "_ab").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, 0)
    p = F.col(price)
    scanned = (
        with_first.withColumn("_j_local", F.max("_first").over(in_bucket))
        .withColumn("_s_local", F.sum(F.coalesce(p, F.lit(0))).over(in_bucket))
        .withColumn("_n_local", F.count(p).over(in_bucket))
    )
    earlier = Window.partitionBy(key).orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)
    bucket_totals = (
        scanned.groupBy(key, "_ab")
        .agg(F.max("_j_local").alias("_bj"), F.max("_s_local").alias("_bs"), F.max("_n_local").alias("_bn"))
        .select(
            key,
            "_ab",
            F.max("_bj").over(earlier).alias("_pj"),
            F.sum("_bs").over(earlier).alias("_ps"),
            F.sum("_bn").over(earlier).alias("_pn"),
        )
    )
    cumulative = (
        scanned.join(bucket_totals, [key, "_ab"], "left")
        .withColumn("_j", F.greatest("_j_local", "_pj"))
        .withColumn("_cs", F.col("_s_local") + F.coalesce("_ps", F.lit(0)))
        .withColumn("_cn", F.col("_n_local") + F.coalesce("_pn", F.lit(0)))
        .drop("_j_local", "_s_local", "_n_local", "_pj", "_ps", "_pn", "_first", "_ab")
    )
    # Running totals just before each tick, looked up at the buffer's front.
    front = cumulative.select(
        F.col(key).alias("_fkey"),
        F.col("_arr").alias("_farr"),
        (F.col("_cs") - F.coalesce(p, F.lit(0))).alias("_fs"),
        (F.col("_cn") - p.isNotNull().cast("long")).alias("_fn"),
    )
    joined = cumulative.join(
        front, (F.col(key) == F.col("_fkey")) & (F.col("_j") == F.col("_farr")), "inner"
    )
    total = F.col("_cs") - F.col("_fs")
    count = F.col("_cn") - F.col("_fn")
    out = _mean_and_deviation(joined, price, total, count)
    return out.drop("_arr", "_j", "_cs", "_cn", "_fkey", "_farr", "_fs", "_fn")
