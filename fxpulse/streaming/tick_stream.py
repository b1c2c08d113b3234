"""The live tick consumer as one Structured Streaming job.

Messages are decoded and validated as in batch; rejected messages go to a
quarantine sink with their reason. Accepted ticks are grouped by coin and run
through a FIFO buffer kept in checkpointed group state
(``applyInPandasWithState``): within a micro-batch a coin's ticks are taken in
arrival order (broker time, partition, offset), ticks older than
``t - window`` leave the buffer's front, and the mean of the buffer is the
tick's trailing mean. The batch step is vectorised (see
``fxpulse.operators.rolling`` for why the buffer front is a running maximum).
Raw and enriched columns land together in one file sink, whose commit log and
the checkpoint keep offsets, state and output consistent across restarts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fxpulse.functions.numeric import pct_change
from fxpulse.operators.ticks import TRACKED_COINS, raw_tick_rows, rejected, validate_ticks
from fxpulse.schemas import ENRICHED_COLUMNS, PRICE, RAW_COLUMNS, TICK_FEED
from fxpulse.sources.tick_feed import decode_messages

MICROS = 1_000_000

# The state function runs in Python workers; shipping this module by value
# means executors need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = "t array<bigint>, m array<bigint>, seen bigint"
#: Stands for a price that doesn't fit its column; prices are positive.
NO_PRICE = -1
OUT_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, coin string, pair string, m bigint, "
    "event_time timestamp, source string, broker_time timestamp, vwap_m bigint, number bigint"
)
#: Ids hold a coin's place in the list of tracked coins in their low bits.
COIN_BITS = 12
#: Messages of a replayed micro-batch for each task after a shuffle.
TASK_ROWS = 200_000


def buffer_means(t_buf: np.ndarray, m_buf: np.ndarray, t_new: np.ndarray, m_new: np.ndarray, window_us: int):
    """Means (in millionths, half up) for new ticks appended to a FIFO buffer.

    Ticks without a price (``NO_PRICE``) pass through the buffer but don't count.
    ``t_buf``/``m_buf`` is the buffer carried from earlier batches (its front
    is the current pointer), ``t_new``/``m_new`` the new ticks in arrival order.
    Returns the means, whether there are the 2 ticks that a mean needs, and the
    index of the new buffer's front in the concatenated arrays.
    """
    t_all = np.concatenate([t_buf, t_new]).astype(np.int64)
    m_all = np.concatenate([m_buf, m_new]).astype(np.int64)
    nb, n = len(t_buf), len(t_all)
    order = np.argsort(t_all, kind="stable")
    suffix_min = np.minimum.accumulate(order[::-1])[::-1]
    first = suffix_min[np.searchsorted(t_all[order], t_all[nb:] - window_us, side="left")]
    front = np.maximum.accumulate(np.maximum(first, 0))
    priced = m_all != NO_PRICE
    m_all = np.where(priced, m_all, 0)
    counts = _between(priced, front, nb)
    enough = counts >= 2
    return np.where(enough, _half_up_mean(m_all, front, nb, np.maximum(counts, 1)), 0), enough, int(front[-1]) if len(front) else 0


def _between(values: np.ndarray, front: np.ndarray, start: int) -> np.ndarray:
    """Sums from each ``front`` up to and including the places from ``start`` on."""
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return sums[start + 1 :] - sums[front]


def _half_up_mean(values: np.ndarray, front: np.ndarray, start: int, counts: np.ndarray) -> np.ndarray:
    """Exact means in 64 bits: sums may exceed these, so the high and low 30
    bits of the values are added apart and divided in turn."""
    high, rest = np.divmod(_between(values >> 30, front, start), counts)
    low, rest = np.divmod((rest << 30) + _between(values & ((1 << 30) - 1), front, start), counts)
    return (high << 30) + low + (2 * rest >= counts)


def _advance(key, batches: Iterator[pd.DataFrame], state: GroupState, window_us: int) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True)
    t_buf, m_buf, seen = state.get if state.exists else ([], [], 0)
    pdf = pdf.sort_values(["_arr", "kafka_partition", "kafka_offset"], kind="stable")
    # Copies of a message arrive together.
    places = pdf[["kafka_partition", "kafka_offset"]].to_numpy(dtype=np.int64)
    pdf = pdf[np.append(True, (places[1:] != places[:-1]).any(axis=1))]
    old = [np.asarray(x or [], dtype=np.int64) for x in (t_buf, m_buf)]
    new = [pdf[x].to_numpy(dtype=np.int64) for x in ("_t", "_m")]
    means, enough, front = buffer_means(*old, *new, window_us)
    kept = [np.concatenate(x)[front:].tolist() for x in zip(old, new)]
    state.update((*kept, seen + len(pdf)))
    columns = ["kafka_partition", "kafka_offset", "coin", "pair", "_m", "event_time", "source", "broker_time"]
    yield pdf[columns].rename(columns={"_m": "m"}).assign(
        vwap_m=pd.Series(means, pdf.index, "Int64").where(enough),
        number=np.arange(seen + 1, seen + len(pdf) + 1),
    )


def stateful_trailing_mean(
    ticks: DataFrame, window_seconds: int = 60, coins: Sequence[str] = TRACKED_COINS
) -> DataFrame:
    """Per-coin FIFO-buffer mean over a (streaming) DataFrame of accepted raw
    tick rows that keep ``broker_time``; copies of a message within a
    micro-batch count once. Adds vwap_1min, pct_from_vwap and
    ``id``, which is unique and rises in each coin's arrival order. ``coins``
    lists all coins of ``ticks``; later runs may only add to its end."""
    window_us = window_seconds * MICROS
    prepared = ticks.select(
        "kafka_partition",
        "kafka_offset",
        "coin",
        "pair",
        "event_time",
        "source",
        "broker_time",
        F.unix_micros("broker_time").alias("_arr"),
        F.unix_micros("event_time").alias("_t"),
        F.coalesce((F.col("price_usd") * F.lit(MICROS)).cast("long"), F.lit(NO_PRICE)).alias("_m"),
    )

    def advance(key, batches, state):
        return _advance(key, batches, state, window_us)

    out = prepared.groupBy("coin").applyInPandasWithState(
        advance, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    price = F.when(F.col("m") != NO_PRICE, (F.col("m").cast("decimal(20,0)") / F.lit(MICROS)).cast(PRICE))
    vwap = (F.col("vwap_m").cast("decimal(20,0)") / F.lit(MICROS)).cast(PRICE)
    return out.select(
        "kafka_partition",
        "kafka_offset",
        "coin",
        "pair",
        price.alias("price_usd"),
        "source",
        "event_time",
        "broker_time",
        vwap.alias("vwap_1min"),
        F.shiftleft("number", COIN_BITS).bitwiseOR(F.array_position(F.array(*map(F.lit, coins)), F.col("coin"))).alias("id"),
    ).withColumn("pct_from_vwap", pct_change(F.col("price_usd"), F.col("vwap_1min")))


def read_tick_stream(
    spark: SparkSession,
    path: str | None = None,
    file_glob: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 1 << 30,
    max_offsets_per_trigger: int = 5_000_000,
) -> DataFrame:
    """The price topic as a stream in the topic-export shape.

    With ``kafka_options`` (bootstrap servers, subscribe) it reads from the
    earliest offset; otherwise it reads Parquet files of topic rows from
    ``path`` (optionally only files matching ``file_glob``). Micro-batches are
    capped in bytes (or files) or offsets, which bounds what one coin's state step holds.
    """
    if kafka_options is not None:
        raw = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
            .options(**kafka_options)
            .load()
        )
        return raw.select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("broker_time"),
            "topic",
        )
    reader = spark.readStream.schema(TICK_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def start_tick_pipeline(
    messages: DataFrame,
    output_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    window_seconds: int = 60,
    available_now: bool = True,
    unique_messages: bool = False,
):
    """Start the consumer: enriched ticks to ``output_path``, rejects with
    their message text to ``quarantine_path``. Returns the two streaming queries.

    ``available_now`` replays everything available as one bounded run and
    stops; otherwise the queries run continuously. Files may hold a message
    more than once, also in later ones, so the (partition, offset) of every
    accepted tick is remembered and copies are left out. A broker delivers each
    offset once: pass ``unique_messages`` there, which needs no such memory, and
    wherever all copies of a message come in one micro-batch.
    """
    validated = validate_ticks(decode_messages(messages, keep_text=True))
    ticks = raw_tick_rows(validated, keep_arrival=True)
    if not unique_messages:
        ticks = ticks.dropDuplicates(["kafka_partition", "kafka_offset"])
    enriched = stateful_trailing_mean(ticks, window_seconds).withColumns(
        {"ingested_at": F.current_timestamp(), "processed_at": F.current_timestamp()}
    )

    def start(df: DataFrame, path: str, name: str):
        writer = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", f"{checkpoint_path}/{name}"
        ).outputMode("append")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return start(enriched, output_path, "enriched"), start(rejected(validated), quarantine_path, "quarantine")


def tick_tables(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The consumer's stored rows as the tables of raw and of enriched ticks,
    in the shape that the dashboard's queries read.

    These tables have no room for ticks whose price doesn't fit its column;
    those stay in the stored rows only.
    """
    rows = stored.where("price_usd IS NOT NULL")
    return rows.select(*RAW_COLUMNS), rows.select(*ENRICHED_COLUMNS)


def run_tick_pipeline_to_end(
    spark: SparkSession,
    messages: DataFrame,
    output_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    window_seconds: int = 60,
    unique_messages: bool = False,
) -> DataFrame:
    """Replay all available messages as one bounded run and return the stored
    enriched rows."""
    for query in start_tick_pipeline(
        messages, output_path, quarantine_path, checkpoint_path, window_seconds, unique_messages=unique_messages
    ):
        query.awaitTermination()
    return spark.read.parquet(output_path)


def topic_slices(spark: SparkSession, topic: DataFrame, folder: str, batch_rows: int = 5_000_000) -> Iterator[DataFrame]:
    """A stored topic as streams to consume one after the other, in arrival order.

    The topic, in whatever files it is stored, is dealt into slices of
    ``broker_time`` with about ``batch_rows`` messages, all in one pass, which
    lie below ``folder`` (a new one for each replay). Each slice is one
    micro-batch, so no file order matters and one coin's share of a batch stays
    bounded. Messages without a ``broker_time`` belong to the first slice.
    Copies of a message have the same ``broker_time`` and so the same slice.
    """
    at = F.unix_micros("broker_time")
    slices = max(1, -(-topic.count() // batch_rows))
    cuts = [i / slices for i in range(1, slices)]
    edges, last = topic.select(F.percentile_approx(at, cuts), F.max(at)).first() if cuts else (None, None)
    # Without repeated edges, or one at the end, no slice is empty.
    edges = sorted({edge for edge in edges or [] if edge < last})
    if edges:
        number = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < at))
        topic.withColumn("slice", F.when(at.isNull(), 0).otherwise(number)).write.partitionBy("slice").parquet(f"{folder}/topic")
    else:
        topic.write.parquet(f"{folder}/topic/slice=0")
    for i in range(len(edges) + 1):
        # The checkpoint also knows the slices before, so they stay part of the source.
        upto = ",".join(map(str, range(i + 1)))
        yield read_tick_stream(spark, f"{folder}/topic/slice={{{upto}}}", max_files_per_trigger=1_000_000)


@contextmanager
def tasks_for_batches(spark: SparkSession, batch_rows: int) -> Iterator[None]:
    """Within it, shuffles have no more tasks than ``batch_rows`` messages need.

    The session's number may suit the whole topic. Every task of a stream's
    state reports all its figures to the driver, with or without rows, so that
    many tasks for each batch would send the driver the square of the topic.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(1, -(-batch_rows // TASK_ROWS)))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replay_topic(
    spark: SparkSession, topic: DataFrame, folder: str, window_seconds: int = 60, batch_rows: int = 5_000_000
) -> DataFrame:
    """Run a stored topic through the consumer in arrival order, in slices of
    about ``batch_rows`` messages. Returns the stored enriched rows."""
    stored = None
    for messages in topic_slices(spark, topic, folder, batch_rows):
        with tasks_for_batches(spark, batch_rows):
            stored = run_tick_pipeline_to_end(
                spark, messages, f"{folder}/ticks", f"{folder}/quarantine", f"{folder}/checkpoints", window_seconds, unique_messages=True
            )
    return stored
