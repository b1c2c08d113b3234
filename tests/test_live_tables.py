"""Tables kept by the tick stream: any split into batches gives the same rows,
late ticks included, and a stop between two writes changes nothing."""

import datetime as dt
import random
import tempfile
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fxpulse.operators.alerts import price_alerts
from fxpulse.operators.candles import finished_candles
from fxpulse.operators.tick_queries import latest_ticks
from fxpulse.plans.reports import tick_price_alerts
from fxpulse.session import shared_dir
from fxpulse.sources.table_set import WHOLE, TableSet
from fxpulse.streaming.live_tables import live_cards, live_tables, replay_into_tables

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 15, 23, 0, tzinfo=UTC)
TOPIC = "kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, broker_time timestamp, topic string"


def topic_rows():
    """Topic rows made up for the test: late ticks, jumps, equal times, two
    partitions, a repeated row and a price that doesn't fit."""
    rng, rows = random.Random(4), []
    for i in range(240):
        at = START + dt.timedelta(seconds=40 * i)
        event = at - dt.timedelta(seconds=rng.choice([0, 0, 0, 40, 900, 4000]))
        price = "1e13" if i == 70 else 100 + rng.choice([0, 0, 0, 0.05, 3, -3]) if i % 40 < 20 else 100
        value = f'{{"coin": "{"BTC" if i % 3 else "ETH"}", "price_usd": {price}, "pair": "X/USD", "timestamp": "{event.isoformat()}"}}'
        rows.append((i % 2, i // 2, None, value, at, "prices"))
    return [*rows, rows[100]]


def by_key(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def replays(spark):
    """The tables after one batch and after five."""
    topic = spark.createDataFrame(topic_rows(), TOPIC)
    return [replay_into_tables(spark, topic, tempfile.mkdtemp(prefix="/tmp/run-"), n) for n in (1000, 50)]


def test_any_split_gives_the_same_tables(replays):
    one, many = replays
    assert one.last_batch() == 0 and many.last_batch() >= 4
    for name in ("tick_rows", "tick_rows_enriched"):
        written = "ingested_at" if name == "tick_rows" else "processed_at"
        assert by_key(one.read(name).drop(written).collect()) == by_key(many.read(name).drop(written).collect())
    for name in ("candles", "alert_slots"):
        assert by_key(one.read(name).collect()) == by_key(many.read(name).collect())


def test_ids_rise_in_arrival_order(replays):
    rows = replays[1].read("tick_rows").orderBy("id").collect()
    assert len({r.id for r in rows}) == len(rows) == 240
    arrivals = defaultdict(list)
    for r in topic_rows()[:240]:
        coin, event = ("BTC" if '"BTC"' in r[3] else "ETH"), r[3].split('"timestamp": "')[1][:-2]
        arrivals[coin].append(dt.datetime.fromisoformat(event))
    for coin, times in arrivals.items():
        assert [r.event_time.astimezone(UTC) for r in rows if r.coin == coin] == times


def test_candles_equal_plain_grouping(replays):
    ticks = [r for r in replays[0].read("tick_rows").orderBy("id").collect()]
    groups = defaultdict(list)
    for r in ticks:  # id order is each coin's arrival order
        t = r.event_time.astimezone(UTC)
        minute = t.replace(second=0, microsecond=0)
        for span, start in (("minute", minute), ("hour", minute.replace(minute=0)), ("day", minute.replace(minute=0, hour=0))):
            groups[r.coin, span, start].append((t, r.price_usd))
    want = set()
    for key, found in groups.items():
        priced = sorted((x for x in found if x[1] is not None), key=lambda x: x[0])
        prices = [p for _, p in priced] or [None]
        known = prices if priced else None
        want.add((*key, prices[0], max(known) if known else None, min(known) if known else None, prices[-1], len(found)))
    got = finished_candles(replays[1].read("candles")).collect()
    assert {(r.coin, r.span, r.start.astimezone(UTC), *r[3:]) for r in got} == want and len(got) == len(want)


def test_alerts_equal_plain_stepping(replays):
    ticks, want = replays[0].read("tick_rows_enriched").orderBy("coin", "event_time").collect(), []
    for r in ticks:
        if r.pct_from_vwap is None or abs(r.pct_from_vwap) < Decimal("0.1"):
            continue
        if want and want[-1][0] == r.coin and r.event_time - want[-1][2] <= dt.timedelta(minutes=5):
            want[-1][2:] = [r.event_time, want[-1][3] + 1, max(want[-1][4], r.pct_from_vwap, key=lambda x: (abs(x), x))]
        else:
            want.append([r.coin, r.event_time, r.event_time, 1, r.pct_from_vwap])
    assert len(want) > 3
    assert by_key(price_alerts(replays[1].read("alert_slots")).collect()) == by_key(want)


def test_cards_agree_with_the_read_queries(replays):
    cards = {r.coin: r for r in live_cards(replays[1]).collect()}
    assert sum(r.raw_ticks for r in cards.values()) == sum(r.enriched_ticks for r in cards.values()) == 240
    for r in latest_ticks(replays[1].read("tick_rows_enriched"), 3).collect():
        assert (cards[r.coin].price_usd, cards[r.coin].event_time) == (r.price_usd, r.event_time)


def test_a_stop_between_two_writes_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    schemas = {"a": "n int", "b": "n int", "c": "n int, day int", "d": "n int"}
    tables = TableSet(spark, root, schemas, {"c": "day", "d": WHOLE})
    rows = lambda name, *values: spark.createDataFrame(values, schemas[name])
    numbers = lambda name: sorted(r.n for r in TableSet(spark, root, schemas, {"c": "day", "d": WHOLE}).read(name).collect())
    assert numbers("a") == []
    tables.write({"a": rows("a", (1,)), "b": rows("b", (1,)), "c": rows("c", (1, 1), (2, 2)), "d": rows("d", (1,), (2,))})

    class Stop(Exception):
        pass

    def stop(batch):
        raise Stop

    complete, tables._complete = tables._complete, stop
    change = {"a": rows("a", (2,)), "b": rows("b", (2,)), "c": rows("c", (3, 2)), "d": rows("d", (9,))}
    with pytest.raises(Stop):
        tables.write(change)
    assert (numbers("a"), numbers("b"), numbers("c"), numbers("d")) == ([1], [1], [1, 2], [1, 2])
    tables._complete = complete
    for _ in range(2):  # the second time the batch is already complete
        tables.write(change, 1)
    assert (numbers("a"), numbers("b"), numbers("c"), numbers("d")) == ([1, 2], [1, 2], [1, 3], [9])
    tables.write({"c": rows("c", (4, 2))})
    assert numbers("c") == [1, 4] and numbers("a") == [1, 2]


def test_tables_of_an_empty_topic(spark):
    tables = replay_into_tables(spark, spark.createDataFrame([], TOPIC), tempfile.mkdtemp(prefix="/tmp/run-"))
    assert live_cards(tables).count() == 0
    assert live_tables(spark, tempfile.mkdtemp(prefix="/tmp/run-")).read("candles").count() == 0


@pytest.mark.parametrize("name", ["tick_rows", "candles", "alert_slots"])
def test_tables_are_written_without_the_state_of_the_stream(spark, monkeypatch, name):
    plans, write = [], TableSet.write

    def noted(self, tables, *args, **kwargs):
        plans.append(tables[name]._jdf.queryExecution().toString())
        return write(self, tables, *args, **kwargs)

    monkeypatch.setattr(TableSet, "write", noted)
    value = '{"coin": "BTC", "price_usd": 1, "pair": "BTC/USD", "timestamp": "2024-01-15T08:00:00"}'  # made up for the test
    topic = spark.createDataFrame([(0, 0, "BTC", value, None, "prices")], TOPIC)
    replay_into_tables(spark, topic, tempfile.mkdtemp(prefix="/tmp/run-"))
    assert plans and not [x for x in plans if "InMemoryRelation" in x or "WithState" in x]


def test_tasks_follow_the_batch_not_the_session(spark):
    """A replay's state has as many parts as its batches need."""
    name, folder = "spark.sql.shuffle.partitions", tempfile.mkdtemp(prefix="/tmp/run-")
    before = spark.conf.get(name)
    spark.conf.set(name, "9")
    try:
        replay_into_tables(spark, spark.createDataFrame(topic_rows(), TOPIC), folder, 400_000)
        assert spark.conf.get(name) == "9"
    finally:
        spark.conf.set(name, before)
    assert len([x for x in Path(folder, "live/state/0").iterdir() if x.name.isdigit()]) == 2


def test_alerts_need_few_tasks_in_a_large_session(spark):
    """One micro-batch's state has far fewer parts than a session for a large topic."""
    name, folder = "spark.sql.shuffle.partitions", tempfile.mkdtemp(prefix="/tmp/run-")
    spark.createDataFrame(topic_rows(), TOPIC).write.parquet(f"{folder}/tick_feed.parquet")
    states = lambda: set(Path(shared_dir(spark).removeprefix("file:")).glob("fxpulse-live-tables-*/live/state/0"))
    before, old = spark.conf.get(name), states()
    spark.conf.set(name, "60")
    try:
        assert tick_price_alerts(spark, folder).agg(F.sum("ticks")).first()[0] > 0
    finally:
        spark.conf.set(name, before)
    (state,) = states() - old
    assert len([x for x in state.iterdir() if x.name.isdigit()]) <= 25
