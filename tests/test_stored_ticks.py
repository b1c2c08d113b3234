"""Recovery of rejected ticks, the enriched table's rebuild and freshness."""

import datetime as dt
import glob
import tempfile
from decimal import Decimal

import pytest

from fxpulse.operators.health import stream_service_levels
from fxpulse.operators.tick_queries import freshness_pulse, ops_timeline, recent_tick_count, stale_stream_coins
from fxpulse.plans import sql, stored_ticks
from fxpulse.sources.table_set import TableSet

UTC = dt.timezone.utc
AT = dt.datetime(2024, 1, 15, 8, 0, tzinfo=UTC)
TOPIC = "kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, broker_time timestamp, topic string"


def test_legacy_ticks_leave_the_quarantine_once(spark):
    # Messages made up for the test: the first two only lack a pair.
    values = [
        '{"coin": "BTC", "price_usd": 5, "timestamp": "2024-01-15T08:00:00"}',
        '{"coin": "ETH", "price_usd": 6, "pair": null, "timestamp": "2024-01-15T08:00:01", "source": "s"}',
        '{"coin": "BTC", "price_usd": 0, "timestamp": "2024-01-15T08:00:00"}',
        '{"coin": "btc", "price_usd": 5, "timestamp": "2024-01-15T08:00:00"}',
        '{"price_usd": 5, "timestamp": "2024-01-15T08:00:00"}',
        '{"coin": "BTC", "price_usd": 5, "pair": "BTC/USD", "timestamp": "2024-01-15T08:00:00"}',
        '{"coin": "B',
    ]
    rows = [(0, i, None, v, AT + dt.timedelta(days=i // 2), "prices") for i, v in enumerate(values)]
    tables = stored_ticks.topic_tables(spark, tempfile.mkdtemp(prefix="/tmp/run-"))
    stored_ticks.store_topic(tables, spark.createDataFrame([*rows, rows[0]], TOPIC))
    offsets = lambda name: sorted(r.kafka_offset for r in tables.read(name).collect())
    assert (offsets("raw_ticks"), offsets("quarantine")) == ([5], [0, 1, 2, 3, 4, 6])
    got = sorted(stored_ticks.recover_legacy_ticks(tables).collect())
    assert [(r.kafka_offset, r.pair, r.source) for r in got] == [(0, "BTC/USD", "coinbase_stream"), (1, "ETH/USD", "s")]
    for _ in range(2):
        assert (offsets("raw_ticks"), offsets("quarantine")) == ([0, 1, 5], [2, 3, 4, 6])
        assert stored_ticks.recover_legacy_ticks(tables).count() == 0


def test_a_failed_rebuild_leaves_the_old_table(spark, monkeypatch):
    rows = [(i, "BTC", "BTC/USD", Decimal(100 + i), AT + dt.timedelta(seconds=i)) for i in range(4)]
    frame = spark.createDataFrame(rows, "id bigint, coin string, pair string, price_usd decimal(18,6), event_time timestamp")
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    tables = stored_ticks.enriched_table(spark, root)
    assert stored_ticks.replace_enriched_ticks(tables, frame).count() == 4

    def fail(batch):
        raise OSError("no space left")

    monkeypatch.setattr(tables, "_complete", fail)
    with pytest.raises(OSError):
        stored_ticks.replace_enriched_ticks(tables, frame.where("id < 2"))
    assert stored_ticks.enriched_table(spark, root).read("tick_rows_enriched").count() == 4


def test_pulse_shows_every_minute(spark):
    minutes = lambda n: dt.timedelta(minutes=n)
    rows = [("BTC", AT - minutes(9), AT - minutes(9)), ("BTC", AT, AT + minutes(2)), ("BTC", AT, None), ("ETH", AT - minutes(30), AT - minutes(20))]
    frame = spark.createDataFrame(rows, "coin string, event_time timestamp, processed_at timestamp")
    got = freshness_pulse(frame, AT, 10).collect()
    assert [r.minute.astimezone(UTC) for r in got] == [AT - minutes(10 - i) for i in range(13)]
    assert [(r.ingest_lag_s, r.writes_per_min) for r in got] == [(0, 0), (0, 1), *[(0, 0)] * 10, (120, 1)]
    assert [tuple(r) for r in got if r.writes_per_min] == [tuple(r) for r in ops_timeline(frame, AT, 10).collect()]
    assert freshness_pulse(frame.limit(0), AT, 10).count() == 11


def test_silent_coins_show(spark):
    rows = [("BTC", AT - dt.timedelta(seconds=120)), ("BTC", None), ("ETH", AT - dt.timedelta(seconds=119)), ("SOL", None), ("DOGE", AT)]
    frame = spark.createDataFrame(rows, "coin string, ingested_at timestamp")
    assert sorted((r.coin, r.age_s) for r in stale_stream_coins(frame, AT).collect()) == [("BTC", 120.0), ("SOL", None)]
    for coin in ("BTC", "ETH", "SOL"):
        fresh = recent_tick_count(frame.where(frame.coin == coin), AT).first()[0]
        assert (fresh == 0) == (coin in ("BTC", "SOL"))


def test_history_holds_every_tick_once(spark):
    second = lambda n: AT + dt.timedelta(seconds=n)
    one = [
        ("BTC", "BTC/USD", Decimal(5), AT, None, second(3)), ("BTC", "BTC/USD", Decimal(5), AT, "a", second(2)), ("BTC", "BTC/USD", None, AT, None, None),
        ("BTC", "BTC/USD", None, AT, "z", None), ("btc", "BTC/USD", Decimal(5), AT, "z", second(1)),
    ]
    two = [("BTC", "BTC/USD", Decimal(5), AT, "b", second(1)), ("ETH", "ETH/USD", Decimal(5), second(9), "b", second(9))]
    columns = "coin string, pair string, price_usd decimal(18,6), event_time timestamp, source string, ingested_at timestamp"
    first, later = spark.createDataFrame(one, columns), spark.createDataFrame(two, columns)
    tables = stored_ticks.tick_history(spark, tempfile.mkdtemp(prefix="/tmp/run-"))
    assert stored_ticks.merge_ticks(tables, first, first.limit(0)) == 3
    rows = {(r.coin, r.price_usd): (r.source, r.ingested_at and r.ingested_at.astimezone(UTC), r.copies) for r in tables.read("tick_rows").collect()}
    assert rows == {("BTC", Decimal(5)): ("a", second(2), 2), ("BTC", None): ("coinbase_stream", None, 2), ("btc", Decimal(5)): ("z", second(1), 1)}
    assert [stored_ticks.merge_ticks(tables, x) for x in (first, later, later, first.limit(0))] == [0, 1, 0, 0]
    ticks = tables.read("tick_rows").orderBy("id").collect()
    assert ticks[-1].coin == "ETH" and len({r.id for r in ticks}) == 4
    assert recent_tick_count(tables.read("tick_rows"), second(9)).first()[0] == 3


def test_service_of_quiet_days_and_failed_writes(spark):
    second = lambda n: AT + dt.timedelta(seconds=n)
    raw = [
        ("BTC", AT, Decimal(1), AT), ("BTC", AT, Decimal(1), second(11)), ("BTC", second(20), Decimal(2), second(10)),
        ("ETH", AT, Decimal(1), second(2 * 86400)), ("SOL", AT, Decimal(1), None),
    ]
    frame = spark.createDataFrame(raw, "coin string, event_time timestamp, price_usd decimal(18,6), ingested_at timestamp")
    enriched = frame.where("price_usd = 1 AND coin = 'BTC'").drop("ingested_at")
    got = {(r.coin, r.date.day): tuple(r)[2:] for r in stream_service_levels(frame, enriched).collect()}
    assert got.keys() == {(coin, day) for coin in ("BTC", "ETH") for day in (15, 16, 17)}
    # Fresh at 8:00, 8:01 and 8:02 of the 960 minutes left of the first day.
    assert got["BTC", 15] == pytest.approx((3, 300 / 960, 200 / 3, 1))
    assert got["BTC", 16] == (0, 0.0, None, 0)
    assert got["ETH", 17] == pytest.approx((1, 100 / 481, 0, 1))


def test_a_large_day_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    tables = TableSet(spark, root, {"a": "n long, day int"}, {"a": "day"})
    rows = spark.range(0, 200_000, 1, 8).selectExpr("id AS n", "1 AS day")
    spark.conf.set(size, "100k")
    try:
        tables.write({"a": rows})
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{root}/a/batch=0/day=1/*.parquet")) > 1
    assert tables.read("a").distinct().count() == 200_000
