"""Named reports: each reads the stored tables from a folder and returns a
DataFrame, with the dashboard's and scheduler's standard parameters.

Reports over the exported tick tables are evaluated at ``TICK_AS_OF`` and
those over the exported rate table at ``RATE_AS_OF``; loads default to
``RUN_DATE``. Callers wanting other instants use the operators directly.
Jobs that write (loads, repair, import, rebuilds, the stream) write below the
session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.operators import health, prices, rate_history, rate_queries, rates, tick_queries, ticks
from fxpulse.operators.alerts import price_alerts
from fxpulse.operators.candles import finished_candles
from fxpulse.operators.cross import cross_rate_series as _cross_rate_series
from fxpulse.operators.cross import snapshot_with_crosses as _snapshot_with_crosses
from fxpulse.operators.rolling import (
    suggest_bucket_seconds,
    trailing_mean_arrival_buffer,
    trailing_mean_event_time,
)
from fxpulse.plans import jobs, stored_ticks
from fxpulse.plans.version_table import add_loads, version_tables
from fxpulse.plans.warehouse import rate_warehouse, refresh_warehouse
from fxpulse.session import new_work_dir, prepare
from fxpulse.sources.documents import FOREX_PREFIX, latest_versions, run_date_of_key
from fxpulse.sources.documents import read_snapshot_documents as _read_snapshot_documents
from fxpulse.sources.documents import stale_forex_payloads as _stale_forex_payloads
from fxpulse.sources.sinks import (
    import_rates,
    import_text_rates,
    land_snapshots,
    publish_messages,
    read_landed_snapshots,
    read_rates,
    read_text_rates,
)
from fxpulse.sources.table_set import TableSet
from fxpulse.sources.tables import read_table, table_exists
from fxpulse.sources.tick_feed import decode_tick_feed as _decode_tick_feed
from fxpulse.streaming.live_tables import live_cards, replay_into_tables
from fxpulse.streaming.tick_stream import replay_topic

TICK_AS_OF = dt.datetime(2025, 12, 24, tzinfo=dt.timezone.utc)
STALE_AS_OF = dt.datetime(2025, 12, 24, 1, 45, tzinfo=dt.timezone.utc)
RATE_AS_OF = dt.date(2025, 6, 30)
RUN_DATE = dt.date(2025, 6, 27)
WINDOW_SECONDS = 60
ARRIVAL = ["broker_time", "kafka_partition", "kafka_offset"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, name)


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.typed_rate_history(_t(spark, tables_dir, "rate_history"))


# ------------------------------------------------------------- tick dashboard


def coin_tick_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_queries.coin_tick_series(_t(spark, tables_dir, "tick_rows_enriched"), "BTC", TICK_AS_OF, 180)


def tick_series_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_queries.tick_series_with_fallback(_t(spark, tables_dir, "tick_rows_enriched"), TICK_AS_OF)


def recent_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_queries.recent_ticks(_t(spark, tables_dir, "tick_rows_enriched"), 30)


def recent_coin_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_queries.recent_ticks(_t(spark, tables_dir, "tick_rows_enriched"), 30, coin="ETH")


def latest_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_queries.latest_ticks(_t(spark, tables_dir, "tick_rows_enriched"), 3)


def tick_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, stretches of over two minutes without a stored tick."""
    return tick_queries.tick_feed_gaps(_t(spark, tables_dir, "tick_rows"), 120)


def tick_rows_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins and minutes where raw and enriched tick rows disagree in count."""
    return tick_queries.tick_rows_consistency(_t(spark, tables_dir, "tick_rows"), _t(spark, tables_dir, "tick_rows_enriched"))


def recent_tick_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_queries.recent_tick_count(_t(spark, tables_dir, "tick_rows"), TICK_AS_OF)


def recent_coin_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_queries.recent_coin_stats(_t(spark, tables_dir, "tick_rows_enriched"), TICK_AS_OF)


def ops_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_queries.ops_timeline(_t(spark, tables_dir, "tick_rows_enriched"), TICK_AS_OF, 120)


def freshness_pulse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and ingest lag of every minute of six hours, silent ones included."""
    return tick_queries.freshness_pulse(_t(spark, tables_dir, "tick_rows_enriched"), TICK_AS_OF, 360)


def stream_service_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability, on-time writes and failed writes of every coin and day."""
    return health.stream_service_levels(_t(spark, tables_dir, "tick_rows"), _t(spark, tables_dir, "tick_rows_enriched"))


def stale_stream_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked coins that had no tick written for two minutes."""
    return tick_queries.stale_stream_coins(_t(spark, tables_dir, "tick_rows"), STALE_AS_OF)


# ------------------------------------------------------------------- health


def health_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.health_counters(
        spark,
        _t(spark, tables_dir, "tick_rows"),
        _t(spark, tables_dir, "tick_rows_enriched"),
        _t(spark, tables_dir, "rate_history"),
        TICK_AS_OF,
    )


def stream_health_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.stream_health_status(health_counters(spark, tables_dir), TICK_AS_OF)


def freshness_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    if not table_exists(spark, tables_dir, "tick_rows"):
        return health.freshness_checks(spark, None, None, None)
    raw = _t(spark, tables_dir, "tick_rows")
    enriched = _t(spark, tables_dir, "tick_rows_enriched")
    return health.freshness_checks(
        spark,
        raw,
        tick_queries.recent_tick_count(raw, TICK_AS_OF),
        tick_queries.recent_coin_stats(enriched, TICK_AS_OF),
    )


def run_freshness_monitor(spark: SparkSession, tables_dir: str) -> list:
    """The scheduled check: collect the few check rows and fail on any miss."""
    results = freshness_monitor(spark, tables_dir).collect()
    failed = [r.check_name for r in results if not r.passed]
    if failed:
        raise RuntimeError(f"freshness check failed: {', '.join(failed)}")
    return results


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = tick_queries.latest_ticks(_t(spark, tables_dir, "tick_rows_enriched"), 3)
    daily = rate_queries.rate_snapshot(_typed(spark, tables_dir), 10)
    return health.overview_kpis(spark, live, daily)


def market_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = tick_queries.latest_ticks(_t(spark, tables_dir, "tick_rows_enriched"), 3)
    daily = rate_queries.rate_snapshot(_typed(spark, tables_dir), 10)
    return health.market_board(live, daily)


# ------------------------------------------------------------ snapshot documents


def read_snapshot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_snapshot_documents(_t(spark, tables_dir, "landed_documents"))


def clean_forex_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.clean_forex_rates(_t(spark, tables_dir, "landed_documents"))


def clean_crypto_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.clean_crypto_rates(_t(spark, tables_dir, "landed_documents"))


def snapshot_rate_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.snapshot_rate_rejects(_t(spark, tables_dir, "landed_documents"))


def stale_forex_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stale_forex_payloads(_t(spark, tables_dir, "landed_documents"))


def ingest_cross_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.ingest_cross_rates(rates.clean_forex_rates(_t(spark, tables_dir, "landed_documents")))


def unify_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = _t(spark, tables_dir, "landed_documents")
    day = rates.cleaned_daily_rates(landed).where(F.col("run_date") == F.lit(RUN_DATE))
    return rates.unify_daily_rates(day).drop("run_date")


def daily_rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = _t(spark, tables_dir, "landed_documents")
    changed = rates.daily_rate_change(rates.cleaned_daily_rates(landed), _typed(spark, tables_dir))
    return changed.select("run_date", "currency_pair", "source", "rate_date", "rate", "prev_rate", "pct_change")


# ------------------------------------------------------------ rate table jobs


def _imported_rates(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = f"{new_work_dir(spark, name)}/rates"
    import_rates(rates.typed_rate_history(_t(spark, tables_dir, "rate_history")), path)
    return path


def import_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'import')}/rates"
    return jobs.import_rate_history(spark, _t(spark, tables_dir, "rate_history"), path).table


def daily_rates_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _imported_rates(spark, tables_dir, "load")
    landed = _t(spark, tables_dir, "landed_documents")
    return jobs.daily_rates_load(spark, landed, path, RUN_DATE).written


def rates_table_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _imported_rates(spark, tables_dir, "load")
    landed = _t(spark, tables_dir, "landed_documents")
    jobs.daily_rates_load(spark, landed, path, RUN_DATE)
    return read_rates(spark, path)


def daily_rates_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _imported_rates(spark, tables_dir, "backfill")
    return jobs.daily_rates_backfill(spark, _t(spark, tables_dir, "landed_documents"), path)


def rates_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.rates_repair(spark, _imported_text_rates(spark, tables_dir))


def crypto_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_work_dir(spark, "landing")
    entries = jobs.crypto_snapshot_entries(_t(spark, tables_dir, "spot_responses"))
    land_snapshots(jobs.crypto_snapshot_documents(entries), store)
    return rates.crypto_document_entries(read_landed_snapshots(spark, store))


def forex_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's forex answer as a document, and list the rates that the
    landed documents hold. The answers are taken from the latest documents."""
    store = new_work_dir(spark, "landing")
    docs = latest_versions(_t(spark, tables_dir, "landed_documents").where(F.col("object_key").startswith(FOREX_PREFIX)))
    answers = docs.select(run_date_of_key(F.col("object_key")).alias("run_date"), "body").where("run_date IS NOT NULL")
    land_snapshots(jobs.forex_snapshot_documents(answers), store)
    return rates.forex_document_entries(read_landed_snapshots(spark, store))


def monthly_rate_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures of every pair after all landed snapshots are loaded."""
    path = _imported_rates(spark, tables_dir, "warehouse")
    jobs.daily_rates_backfill(spark, _t(spark, tables_dir, "landed_documents"), path)
    tables = rate_warehouse(spark, new_work_dir(spark, "warehouse"))
    refresh_warehouse(tables, read_rates(spark, path))
    return tables.read("monthly_rates")


def rate_cutover_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates rebuilt from the landed snapshots against the stored ones, by month."""
    rebuilt = jobs.daily_rates_backfill(spark, _t(spark, tables_dir, "landed_documents"), f"{new_work_dir(spark, 'rebuilt')}/rates")
    return rate_history.compare_rates(rebuilt.withColumn("id", F.lit(None).cast("long")), _typed(spark, tables_dir))


def rate_change_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose previous rate or change was wrong and is now corrected."""
    corrected = jobs.refresh_rate_changes(spark, _imported_rates(spark, tables_dir, "refresh"))
    return corrected.select("id", "currency_pair", "rate_date", "old_prev_rate", "new_prev_rate", "old_pct_change", "new_pct_change")


def coin_rate_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin rates that were missing from the stored table and are now in it."""
    path = _imported_rates(spark, tables_dir, "recovery")
    return jobs.recover_coin_rates(spark, _t(spark, tables_dir, "spot_responses"), path)


def rate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each daily rate with the time it held."""
    tables = version_tables(spark, new_work_dir(spark, "versions"))
    add_loads(tables, _typed(spark, tables_dir))
    return tables.read("rate_versions").drop("month")


# ------------------------------------------------------------ rate table reads


def typed_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir)


def _imported_text_rates(spark: SparkSession, tables_dir: str) -> str:
    path = f"{new_work_dir(spark, 'repair')}/rates_text"
    import_text_rates(_t(spark, tables_dir, "rate_history"), path)
    return path


def rate_nan_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after its NaN changes were cleared."""
    path = _imported_text_rates(spark, tables_dir)
    jobs.clear_nan_changes(spark, path)
    return read_text_rates(spark, path)


def nan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.nan_audit(_t(spark, tables_dir, "rate_history"))


def dedupe_rates_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.dedupe_rates_keep_last(_typed(spark, tables_dir))


def duplicate_rate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.duplicate_rate_audit(_typed(spark, tables_dir))


def backfill_cross_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross rows that were missing from the stored table and are now in it."""
    return jobs.append_missing_crosses(spark, _imported_text_rates(spark, tables_dir))


def rate_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected pairs missing on each stored rate date."""
    return rate_queries.rate_day_coverage(_t(spark, tables_dir, "rate_history"))


def latest_rate_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.latest_rate_date(_t(spark, tables_dir, "rate_history"))


def latest_day_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.latest_day_rates(_typed(spark, tables_dir), 10)


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.latest_rates(_typed(spark, tables_dir))


def stale_rate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.stale_rate_pairs(_t(spark, tables_dir, "rate_history"))


def snapshot_with_crosses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot_with_crosses(rate_queries.latest_rates(_typed(spark, tables_dir)))


def rate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.rate_snapshot(_typed(spark, tables_dir), 10)


def mean_abs_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.mean_abs_change(rate_queries.rate_snapshot(_typed(spark, tables_dir), 10))


def watchlist_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.watchlist_latest(_typed(spark, tables_dir))


def watchlist_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.watchlist_history(_typed(spark, tables_dir))


def pair_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.pair_rate_series(_typed(spark, tables_dir), "EUR/USD", RATE_AS_OF, 30)


def pair_row_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.pair_row_change(_typed(spark, tables_dir))


def pair_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, worst fall and correlation with BTC of every pair."""
    return rate_queries.pair_risk_profile(pair_row_change(spark, tables_dir))


def coin_prices_in_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored coin rate in euro and the other forex currencies."""
    return prices.coin_prices_in_currencies(_typed(spark, tables_dir))


def cross_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cross_rate_series(_typed(spark, tables_dir), RATE_AS_OF, 30)


def rate_series_or_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_queries.rate_series_or_derived(_typed(spark, tables_dir), RATE_AS_OF, 30)


# ------------------------------------------------------------------ tick feed


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.validate_ticks(_decode_tick_feed(_t(spark, tables_dir, "tick_feed")))


def decode_tick_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decode_tick_feed(_t(spark, tables_dir, "tick_feed"))


def validate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _validated(spark, tables_dir)


def raw_tick_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.raw_tick_rows(_validated(spark, tables_dir))


def tick_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.tick_reject_counts(_validated(spark, tables_dir))


def _staged_raw_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted raw ticks of the topic, staged once (they are the raw tick
    table): the trailing means size their buckets from them and pass over
    them more than once."""
    prepare(spark)
    new_work_dir(spark, "staging")
    return ticks.raw_tick_rows(_validated(spark, tables_dir), keep_arrival=True).checkpoint(eager=True)


def rolling_mean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _staged_raw_ticks(spark, tables_dir)
    return trailing_mean_event_time(rows, ARRIVAL, window_seconds=WINDOW_SECONDS).select(
        "kafka_partition", "kafka_offset", "coin", "pair", "price_usd", "event_time", "vwap_1min", "pct_from_vwap"
    )


def arrival_buffer_mean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live consumer's buffer rule computed in batch over the whole topic."""
    rows = _staged_raw_ticks(spark, tables_dir)
    width = suggest_bucket_seconds(rows, "broker_time", WINDOW_SECONDS)
    bucket = F.floor(F.unix_micros("broker_time") / F.lit(width * 1_000_000))
    return trailing_mean_arrival_buffer(rows, ARRIVAL, bucket, window_seconds=WINDOW_SECONDS).select(
        "kafka_partition", "kafka_offset", "coin", "pair", "price_usd", "event_time", "vwap_1min", "pct_from_vwap"
    )


def _run_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_topic(spark, _t(spark, tables_dir, "tick_feed"), new_work_dir(spark, "tick-stream"), WINDOW_SECONDS)


def stateful_rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "coin", "pair", "price_usd", "event_time", "vwap_1min", "pct_from_vwap"
    )


def tick_stream_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, tables_dir).select(
        "kafka_partition",
        "kafka_offset",
        "coin",
        "pair",
        "price_usd",
        "source",
        "event_time",
        "vwap_1min",
        "pct_from_vwap",
        "ingested_at",
        "processed_at",
    )


def _live_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return replay_into_tables(spark, _t(spark, tables_dir, "tick_feed"), new_work_dir(spark, "live-tables"))


def live_dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's live card, read from the tick tables that the stream keeps."""
    return live_cards(_live_tables(spark, tables_dir))


def tick_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute, hour and day candles that the stream keeps up to date."""
    return finished_candles(_live_tables(spark, tables_dir).read("candles"))


def tick_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for coins that strayed at least 0.1% from their trailing mean."""
    return price_alerts(_live_tables(spark, tables_dir).read("alert_slots"))


def recover_legacy_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected ticks that only lack a pair, after they joined the raw ticks."""
    tables = stored_ticks.topic_tables(spark, new_work_dir(spark, "recovery"))
    stored_ticks.store_topic(tables, _t(spark, tables_dir, "tick_feed"))
    return stored_ticks.recover_legacy_ticks(tables)


def tick_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported tick table and the topic as one history with every tick once."""
    tables = stored_ticks.tick_history(spark, new_work_dir(spark, "history"))
    topic = ticks.raw_tick_rows(_validated(spark, tables_dir), keep_arrival=True).withColumnRenamed("broker_time", "ingested_at")
    stored_ticks.merge_ticks(tables, _t(spark, tables_dir, "tick_rows"), topic)
    return tables.read("tick_rows").drop("id")


def snapshot_stream_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily crypto rate against the live tick at that moment."""
    return prices.snapshot_stream_check(clean_crypto_rates(spark, tables_dir), _staged_raw_ticks(spark, tables_dir))


def spot_quotes_to_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks.spot_quotes_to_ticks(_t(spark, tables_dir, "spot_responses"))


def spot_tick_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'publish')}/messages"
    messages = ticks.tick_messages(ticks.spot_quotes_to_ticks(_t(spark, tables_dir, "spot_responses")))
    publish_messages(messages, path=out)
    return spark.read.parquet(out)


def rebuild_enriched_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = stored_ticks.enriched_table(spark, new_work_dir(spark, "rebuild"))
    return stored_ticks.replace_enriched_ticks(tables, _t(spark, tables_dir, "tick_rows"))
