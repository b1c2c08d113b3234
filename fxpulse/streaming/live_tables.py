"""The dashboard's tables, kept up to date by the tick stream.

Each micro-batch adds its ticks to the raw and the enriched table and changes
the candles and alert slots that they fall into, all in one step (see
``TableSet``). A batch that is run again after a stop writes the same rows in
the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxpulse.operators.alerts import SLOTS, merge_slots, unusual_slots
from fxpulse.operators.candles import CANDLE_PARTS, candle_parts, merge_candles
from fxpulse.operators.ticks import raw_tick_rows, validate_ticks
from fxpulse.sources.table_set import TableSet
from fxpulse.sources.tick_feed import decode_messages
from fxpulse.streaming.tick_stream import stateful_trailing_mean, tasks_for_batches, topic_slices

SCHEMAS = {
    "tick_rows": "id bigint, coin string, pair string, price_usd decimal(18,6), event_time timestamp, source string, ingested_at timestamp",
    "tick_rows_enriched": (
        "id bigint, coin string, pair string, price_usd decimal(18,6), vwap_1min decimal(18,6), "
        "pct_from_vwap decimal(10,4), event_time timestamp, processed_at timestamp"
    ),
    "candles": CANDLE_PARTS,
    "alert_slots": SLOTS,
}
#: Tables whose rows change, a day at a time.
CHANGING = {"candles": (candle_parts, merge_candles), "alert_slots": (unusual_slots, merge_slots)}


def live_tables(spark: SparkSession, root: str) -> TableSet:
    """The tables below ``root``: ``tick_rows``, ``tick_rows_enriched``,
    ``candles`` and ``alert_slots``."""
    return TableSet(spark, root, SCHEMAS, dict.fromkeys(CHANGING, "day"))


def store_batch(tables: TableSet, ticks: DataFrame, batch: int) -> None:
    """Add one micro-batch of enriched ticks to all tables."""
    if batch <= tables.last_batch():
        return
    ticks = ticks.withColumns({"ingested_at": F.current_timestamp(), "processed_at": F.current_timestamp()})
    # Not cached: each task that reads a cached batch reports all figures of the stream's state to the driver.
    with tables.staged(ticks) as ticks:
        changed = {"tick_rows": ticks, "tick_rows_enriched": ticks}
        for name, (parts, merge) in CHANGING.items():
            new = parts(ticks)
            # Only days that the batch has ticks of are read and written.
            stored = tables.read(name).join(F.broadcast(new.select("day").distinct()), "day", "left_semi")
            changed[name] = merge(stored.unionByName(new))
        tables.write(changed, batch)


def start_live_tables(
    messages: DataFrame,
    root: str,
    checkpoint_path: str,
    window_seconds: int = 60,
    available_now: bool = True,
    unique_messages: bool = False,
) -> StreamingQuery:
    """Keep the live tables up to date from a stream of topic messages.

    With ``available_now`` the query ends when everything available is stored.
    Pass ``unique_messages`` for a broker, which delivers each offset once, or
    if all copies of a message come in one micro-batch; else files may hold a
    message twice, which takes a memory of all offsets.
    """
    ticks = raw_tick_rows(validate_ticks(decode_messages(messages)), keep_arrival=True)
    if not unique_messages:
        ticks = ticks.dropDuplicates(["kafka_partition", "kafka_offset"])
    tables = live_tables(messages.sparkSession, root)
    writer = (
        stateful_trailing_mean(ticks, window_seconds)
        .writeStream.foreachBatch(lambda batch, number: store_batch(tables, batch, number))
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def replay_into_tables(spark: SparkSession, topic: DataFrame, folder: str, batch_rows: int = 5_000_000) -> TableSet:
    """Run a stored topic through the stream in arrival order and return the
    live tables, which lie below ``folder``."""
    for messages in topic_slices(spark, topic, folder, batch_rows):
        with tasks_for_batches(spark, batch_rows):
            start_live_tables(messages, f"{folder}/tables", f"{folder}/live", unique_messages=True).awaitTermination()
    return live_tables(spark, f"{folder}/tables")


def live_cards(tables: TableSet) -> DataFrame:
    """Each coin's number of rows in both tick tables and its newest tick by
    event time, of equal times the later arrival."""
    newest = F.max_by(F.struct("price_usd", "vwap_1min", "pct_from_vwap", "event_time"), F.struct("event_time", "id"))
    raw = tables.read("tick_rows").groupBy("coin").agg(F.count(F.lit(1)).alias("raw_ticks"))
    enriched = tables.read("tick_rows_enriched").groupBy("coin").agg(F.count(F.lit(1)).alias("enriched_ticks"), newest.alias("_newest"))
    return raw.join(enriched, "coin", "full").select(
        "coin", F.coalesce("raw_ticks", F.lit(0)).alias("raw_ticks"), F.coalesce("enriched_ticks", F.lit(0)).alias("enriched_ticks"), "_newest.*"
    )
