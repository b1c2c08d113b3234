"""The streaming consumer equals the batch buffer rule, across micro-batches
and a restart."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from fxpulse.operators.rolling import trailing_mean_arrival_buffer
from fxpulse.operators.tick_queries import latest_ticks, recent_tick_count
from fxpulse.operators.ticks import raw_tick_rows, validate_ticks
from fxpulse.sources.tick_feed import decode_messages, decode_tick_feed
from fxpulse.streaming.tick_stream import read_tick_stream, replay_topic, run_tick_pipeline_to_end, tick_tables
from tests.conftest import tables_dir

COLS = ["kafka_partition", "kafka_offset", "coin", "pair", "price_usd", "event_time", "vwap_1min", "pct_from_vwap"]


def _split_topic(spark, parts=3):
    """Write the topic in arrival-ordered slices, oldest file first."""
    feed = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "tick_feed.parquet"))
    bounds = feed.selectExpr(f"percentile_approx(unix_micros(broker_time), array({', '.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    folder = tempfile.mkdtemp(prefix="/tmp/run-")
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("broker_time") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("broker_time") <= hi)
        out = f"{folder}/slice{i}"
        feed.where(cond).coalesce(1).write.parquet(out)
        files.append(out)
    return feed, files


def _batch_truth(feed):
    rows = raw_tick_rows(validate_ticks(decode_tick_feed(feed)), keep_arrival=True)
    bucket = F.floor(F.unix_micros("broker_time") / F.lit(900 * 1_000_000))
    result = trailing_mean_arrival_buffer(rows, ["broker_time", "kafka_partition", "kafka_offset"], bucket)
    return sorted(tuple(r) for r in result.select(*COLS).collect())


def _stage_files(files, target):
    os.makedirs(target, exist_ok=True)
    for i, src in enumerate(files):
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                dst = os.path.join(target, f"{i:03d}-{name}")
                with open(os.path.join(src, name), "rb") as a, open(dst, "wb") as b:
                    b.write(a.read())
                stamp = time.time() - 1000 + i
                os.utime(dst, (stamp, stamp))


def test_stream_equals_batch_across_batches_and_restart(spark):
    feed, files = _split_topic(spark)
    truth = _batch_truth(feed)
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    source = f"{work}/topic"
    _stage_files(files[:1], source)
    messages = read_tick_stream(spark, source, max_files_per_trigger=1)
    out, quarantine, checkpoints = f"{work}/ticks", f"{work}/quarantine", f"{work}/checkpoints"
    run_tick_pipeline_to_end(spark, messages, out, quarantine, checkpoints)
    # Restart after more of the topic has arrived.
    _stage_files(files[1:], source)
    messages = read_tick_stream(spark, source, max_files_per_trigger=1)
    stored = run_tick_pipeline_to_end(spark, messages, out, quarantine, checkpoints)
    got = sorted(tuple(r) for r in stored.select(*COLS).collect())
    assert got == truth
    quarantined = spark.read.parquet(quarantine).dropDuplicates(["kafka_partition", "kafka_offset"]).count()
    messages_total = feed.dropDuplicates(["kafka_partition", "kafka_offset"]).count()
    assert quarantined + len(got) == messages_total


def test_copies_in_later_batches_are_stored_once(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 15, 8, 0, tzinfo=dt.timezone.utc)
    # Topic rows made up for the test.
    value = '{{"coin": "BTC", "price_usd": {p}, "pair": "BTC/USD", "timestamp": "2024-01-15T08:00:{s:02d}+00:00", "source": "coinbase_stream"}}'
    schema = "kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, broker_time timestamp, topic string"
    first = [(0, i, "BTC", value.format(p=100 + i, s=i), t0 + dt.timedelta(seconds=i), "prices") for i in range(5)]
    # Next file: a full copy of offset 4 and a redelivery of its value at offset 5.
    second = [first[4], (0, 5, "BTC", first[4][3], t0 + dt.timedelta(seconds=6), "prices")]
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    slices = []
    for i, rows in enumerate([first, second]):
        out = f"{work}/slice{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        slices.append(out)
    source = f"{work}/topic"
    _stage_files(slices, source)
    messages = read_tick_stream(spark, source, max_files_per_trigger=1)
    stored = run_tick_pipeline_to_end(spark, messages, f"{work}/ticks", f"{work}/q", f"{work}/c")
    offsets = sorted(r.kafka_offset for r in stored.collect())
    assert offsets == [0, 1, 2, 3, 4, 5]
    last = {r.kafka_offset: r for r in stored.collect()}
    # Offset 5 repeats offset 4's value: mean of the six ticks 100..104 and 104.
    assert str(last[5].vwap_1min) == "102.333333"


TOPIC = "kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, broker_time timestamp, topic string"


def _message(offset, second, price):
    """A topic row made up for the test."""
    import datetime as dt

    value = f'{{"coin": "BTC", "price_usd": {price}, "pair": "BTC/USD", "timestamp": "2024-01-15T08:00:{second:02d}+00:00"}}'
    at = dt.datetime(2024, 1, 15, 8, 0, second, tzinfo=dt.timezone.utc)
    return (0, offset, "BTC", value, at, "prices")


def test_offsets_out_of_order_copies_and_a_price_that_does_not_fit(spark):
    files = [[_message(i, i, 100) for i in range(5, 10)], [_message(i, i, 100) for i in range(5)]]
    files[1] += [_message(7, 7, 100), _message(20, 20, "1e13"), _message(21, 21, 101)]
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(f"{work}/slice{i}")
    for i in range(2):  # the second run goes on from the first one's checkpoint
        _stage_files([f"{work}/slice{i}"], f"{work}/topic/{i}")
        messages = read_tick_stream(spark, f"{work}/topic/*", max_files_per_trigger=1)
        stored = run_tick_pipeline_to_end(spark, messages, f"{work}/ticks", f"{work}/q", f"{work}/c")
    rows = {r.kafka_offset: r for r in stored.collect()}
    assert stored.count() == len(rows) == 12
    assert rows[20].price_usd is None and str(rows[20].vwap_1min) == "100.000000"
    assert str(rows[21].vwap_1min) == "100.090909"  # ten ticks at 100 and one at 101

    raw, enriched = tick_tables(stored)
    assert [latest.price_usd for latest in latest_ticks(enriched, 3).collect()] == [101]
    assert recent_tick_count(raw, _message(0, 59, 1)[4]).first()[0] == 11
    assert raw.select("id").distinct().count() == 11


def test_quarantine_keeps_the_message(spark):
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    # Topic rows made up for the test; the second is cut off on purpose.
    good = _message(0, 0, 100)
    bad = (*_message(1, 1, 100)[:3], '{"coin": "BT', *good[4:])
    spark.createDataFrame([good, bad], TOPIC).write.parquet(f"{work}/topic")
    run_tick_pipeline_to_end(spark, read_tick_stream(spark, f"{work}/topic"), f"{work}/ticks", f"{work}/q", f"{work}/c")
    kept = spark.read.parquet(f"{work}/q").collect()
    assert [(r.kafka_offset, r.reject_reason, r.msg_value) for r in kept] == [(1, "malformed", '{"coin": "BT')]


def test_topic_folder_replays_in_arrival_order(spark):
    feed = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "tick_feed.parquet"))
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    feed.repartition(6).write.parquet(f"{work}/tick_feed.parquet")
    topic = spark.read.parquet(f"{work}/tick_feed.parquet")
    stored = replay_topic(spark, topic, work, batch_rows=-(-feed.count() // 3))
    assert sorted(tuple(r) for r in stored.select(*COLS).collect()) == _batch_truth(feed)


def test_messages_without_a_broker_time_are_replayed(spark):
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    rows = [_message(i, i, 100) for i in range(6)]
    at = next(i for i, name in enumerate(spark.createDataFrame(rows, TOPIC).columns) if name == "broker_time")
    rows[3] = (*rows[3][:at], None, *rows[3][at + 1 :])
    stored = replay_topic(spark, spark.createDataFrame(rows, TOPIC), work, batch_rows=2)
    assert sorted(r.kafka_offset for r in stored.collect()) == list(range(6))


def test_messages_are_parsed_once_for_accepted_ticks(spark):
    ticks = raw_tick_rows(validate_ticks(decode_messages(spark.createDataFrame([_message(0, 0, 100)], TOPIC))))
    plan = ticks._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "parseJson" in line]
    assert ticks.count() == 1


def test_a_replay_deals_its_topic_once_and_drops_copies(spark):
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    rows = [_message(i, i, 100 + i) for i in range(6)]
    stored = replay_topic(spark, spark.createDataFrame([*rows, rows[2], rows[5]], TOPIC), work, batch_rows=3)
    assert sorted(r.kafka_offset for r in stored.collect()) == list(range(6))
    assert spark.read.parquet(f"{work}/topic").count() == 8
    # Only the trailing mean keeps state, not the offsets of all messages.
    assert os.listdir(f"{work}/checkpoints/enriched/state") == ["0"]
