"""Freshness counters, the health status record, scheduled staleness checks
and the overview page's KPIs and market cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.functions.numeric import mean_abs
from fxpulse.functions.times import as_instant, instant_lit, seconds_between
from fxpulse.operators.tick_queries import _since

# Values the status page shows as fixed settings; they are not measured.
FAILED_WRITES = 0
FRESHNESS_SLA_S = 10
UPTIME_PCT = 99.9


def health_counters(
    spark: SparkSession,
    raw: DataFrame,
    enriched: DataFrame,
    rates: DataFrame,
    as_of: dt.datetime | str,
    minutes: int = 5,
) -> DataFrame:
    """One row of stream and batch freshness counters.

    Each counter is a scalar subquery over its own table, so the three scans
    run independently and the row always exists (0 and null on empty input).
    """
    since = _since(as_of, minutes)
    today = F.lit(as_instant(as_of).date())
    raw_agg = raw.agg(F.struct(F.count_if(F.col("ingested_at") >= since).alias("n"), F.max("ingested_at").alias("t")))
    enr_agg = enriched.agg(
        F.struct(F.count_if(F.col("processed_at") >= since).alias("n"), F.max("processed_at").alias("t"))
    )
    rate_agg = rates.agg(F.struct(F.max("rate_date").alias("d"), F.count_if(F.col("rate_date") == today).alias("n")))
    return (
        spark.range(1)
        .select(
            raw_agg.scalar().alias("raw"),
            enr_agg.scalar().alias("enr"),
            rate_agg.scalar().alias("rates"),
        )
        .select(
            F.col("raw.n").alias("raw_rows_5m"),
            F.col("raw.t").alias("latest_raw_time"),
            F.col("enr.n").alias("enriched_rows_5m"),
            F.col("enr.t").alias("latest_stream_time"),
            F.col("rates.d").alias("latest_batch_date"),
            F.col("rates.n").alias("batch_rows_today"),
        )
    )


def stream_health_status(counters: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The health page's status record derived from the counters."""
    delay = F.greatest(seconds_between(instant_lit(as_of), F.col("latest_stream_time")), F.lit(0.0))
    delay = F.coalesce(F.round(delay.cast("decimal(38,6)"), 1).cast("double"), F.lit(0.0))
    live = F.col("enriched_rows_5m") > 0
    return counters.select(
        F.when(F.col("raw_rows_5m") > 0, "Healthy").otherwise("No data").alias("kafka_status"),
        F.when(live, "Running").otherwise("Waiting").alias("consumer_status"),
        F.lit(FAILED_WRITES).cast("int").alias("failed_writes"),
        delay.alias("last_tick_delay_s"),
        F.greatest(F.col("raw_rows_5m") - F.col("enriched_rows_5m"), F.lit(0)).cast("long").alias("consumer_lag"),
        F.lit(FRESHNESS_SLA_S).cast("int").alias("freshness_sla_s"),
        F.when(live, F.lit(UPTIME_PCT)).otherwise(F.lit(0.0)).alias("uptime_pct"),
        F.when(F.col("batch_rows_today") > 0, "success").otherwise("pending").alias("airflow_last_run"),
        "latest_stream_time",
        "latest_batch_date",
        "latest_raw_time",
    )


def stream_service_levels(raw: DataFrame, enriched: DataFrame, stale_minutes: int = 2, target_seconds: int = FRESHNESS_SLA_S) -> DataFrame:
    """Measured service of the stream for every coin and UTC day between the
    first and the last write of the raw table, days without writes included.

    ``uptime_pct`` is the share of the day's whole minutes at which the coin had
    a write less than ``stale_minutes`` old, ``on_time_pct`` the share of writes
    at most ``target_seconds`` after their tick, and ``failed_writes`` counts
    writes that the enriched table lacks. Shares of nothing are null.
    """
    minute_us, day_us = 60_000_000, 86_400_000_000
    written = F.unix_micros("ingested_at")
    writes = raw.where("ingested_at IS NOT NULL")
    tick = ["coin", "event_time", "price_usd"]
    stored = enriched.select(*tick).distinct().withColumn("_stored", F.lit(True))
    on_time = written - F.unix_micros("event_time") <= target_seconds * 1_000_000
    daily = (
        writes.join(stored, tick, "left")
        .groupBy("coin", F.to_date("ingested_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("writes"),
            (F.count_if(on_time) / F.count(F.lit(1)) * 100).alias("on_time_pct"),
            F.count_if(F.col("_stored").isNull()).alias("failed_writes"),
        )
    )

    # A write keeps its coin fresh at the next whole minute and those after it.
    span = writes.agg(F.struct(F.min(written).alias("first"), F.max(written).alias("last"))).scalar()
    fresh = (
        writes.select("coin", F.ceil(written / minute_us).alias("_minute")).distinct()
        .select("coin", F.explode(F.sequence("_minute", F.col("_minute") + (stale_minutes - 1))).alias("_minute")).distinct()
        .where(F.col("_minute") * minute_us <= span["last"])
        .groupBy("coin", F.to_date(F.timestamp_micros(F.col("_minute") * minute_us)).alias("date"))
        .agg(F.count(F.lit(1)).alias("_fresh"))
    )
    start = F.unix_date("date") * F.lit(day_us)
    opened = F.ceil(F.greatest(F.col("_span.first"), start) / minute_us)
    closed = F.floor(F.least(F.col("_span.last"), start + (day_us - 1)) / minute_us)
    minutes = closed - opened + 1
    to_day = lambda end: F.to_date(F.timestamp_micros(F.col(f"_span.{end}")))
    return (
        writes.select("coin").distinct()
        .withColumn("_span", span)
        .withColumn("date", F.explode(F.sequence(to_day("first"), to_day("last"))))
        .join(daily, ["coin", "date"], "left")
        .join(fresh, ["coin", "date"], "left")
        .select(
            "coin",
            "date",
            F.coalesce("writes", F.lit(0)).alias("writes"),
            F.when(minutes > 0, F.coalesce("_fresh", F.lit(0)) / minutes * 100).alias("uptime_pct"),
            "on_time_pct",
            F.coalesce("failed_writes", F.lit(0)).alias("failed_writes"),
        )
    )


def freshness_checks(
    spark: SparkSession,
    raw: DataFrame | None,
    recent_count: DataFrame | None,
    coin_stats: DataFrame | None,
) -> DataFrame:
    """Staleness checks in order; a check runs only if all earlier ones passed.

    ``raw`` is None when the raw tick table does not exist; the recent count
    and per-coin stats are the two later checks' inputs.
    """
    exists = spark.createDataFrame([("raw_table_exists", 1 if raw is not None else 0)], "check_name string, observed bigint")
    first = exists.select("check_name", "observed", (F.col("observed") == 1).alias("passed"))
    if raw is None or recent_count is None or coin_stats is None:
        return first
    n_recent = recent_count.select(F.col("recent_ticks")).scalar()
    n_coins = coin_stats.agg(F.count(F.lit(1))).scalar()
    later = spark.range(1).select(
        F.inline(
            F.array(
                F.struct(F.lit("raw_recent_ticks").alias("check_name"), n_recent.alias("observed"), F.lit(2).alias("step")),
                F.struct(F.lit("enriched_recent_coins").alias("check_name"), n_coins.alias("observed"), F.lit(3).alias("step")),
            )
        )
    )
    later = later.withColumn("passed", F.col("observed") > 0)
    # The third check runs only when the second passed.
    gate = F.when(F.col("step") == 2, F.lit(True)).otherwise(n_recent > 0)
    later = later.where(gate).select("check_name", "observed", "passed")
    return first.unionByName(later)


def overview_kpis(spark: SparkSession, live: DataFrame, daily: DataFrame) -> DataFrame:
    """KPIs over the limited live snapshot and the limited daily snapshot.

    ``latest_stream_time`` and ``latest_batch_date`` are those of each
    snapshot's first row in its own order, as the page shows them.
    """
    first_live = live.limit(1).select("event_time")
    first_daily = daily.limit(1).select("rate_date")
    live_agg = live.agg(
        F.struct(
            F.count_distinct("coin").alias("assets"),
            mean_abs(F.col("pct_from_vwap")).alias("gap"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    daily_agg = daily.agg(
        F.struct(
            F.count_distinct("currency_pair").alias("pairs"),
            mean_abs(F.col("pct_change")).alias("change"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return (
        spark.range(1)
        .select(
            live_agg.scalar().alias("live"),
            daily_agg.scalar().alias("daily"),
            first_live.scalar().alias("latest_stream_time"),
            first_daily.scalar().alias("latest_batch_date"),
        )
        .select(
            F.col("live.assets").alias("live_assets"),
            F.col("daily.pairs").alias("batch_pairs"),
            F.col("live.gap").alias("avg_stream_gap"),
            F.col("daily.change").alias("avg_batch_change"),
            "latest_stream_time",
            "latest_batch_date",
            F.col("live.rows").alias("stream_rows"),
            F.col("daily.rows").alias("batch_rows"),
        )
    )


def market_board(live: DataFrame, daily: DataFrame, cards: int = 6) -> DataFrame:
    """Cards for the live and daily snapshots in one shape, first ``cards``
    of each in the snapshot's own order (the inputs are already limited)."""
    live_cards = live.select(
        F.lit("live").alias("board"),
        F.col("event_time").alias("_o1"),
        F.col("id").alias("_o2"),
        F.col("pair"),
        F.col("price_usd").alias("price"),
        F.col("pct_from_vwap").alias("change"),
        F.lit("signal").alias("change_label"),
    )
    daily_cards = daily.select(
        F.lit("daily").alias("board"),
        F.col("source").alias("_s"),
        F.col("currency_pair").alias("pair"),
        F.col("rate").alias("price"),
        F.col("pct_change").alias("change"),
        F.when(F.col("pct_change").isNotNull(), "24h").otherwise("signal").alias("change_label"),
    )
    from pyspark.sql import Window

    live_pos = F.row_number().over(Window.partitionBy("board").orderBy(F.desc("_o1"), F.desc("_o2")))
    daily_pos = F.row_number().over(
        Window.partitionBy("board").orderBy(F.asc_nulls_first("_s"), F.asc_nulls_first("pair"))
    )
    cols = ["board", "position", "pair", "price", "change", "change_label", "direction"]

    def finish(df: DataFrame, pos) -> DataFrame:
        change = F.coalesce(F.col("change"), F.lit(0).cast("decimal(10,4)"))
        return (
            df.withColumn("position", pos.cast("int"))
            .where(F.col("position") <= cards)
            .withColumn("change", change.cast("decimal(10,4)"))
            .withColumn("direction", F.when(F.col("change") >= 0, "up").otherwise("down"))
            .select(*cols)
        )

    return finish(live_cards, live_pos).unionByName(finish(daily_cards, daily_pos))
