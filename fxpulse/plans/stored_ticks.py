"""Jobs that change stored tick tables as a whole (see ``TableSet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.operators.ticks import DEFAULT_TICK_SOURCE, raw_tick_rows, rejected, validate_ticks
from fxpulse.plans.jobs import rebuild_enriched_ticks
from fxpulse.sources.table_set import WHOLE, TableSet
from fxpulse.sources.tick_feed import MESSAGE_ID, decode_messages

RAW_TICKS = "kafka_partition int, kafka_offset bigint, coin string, pair string, price_usd decimal(18,6), event_time timestamp, source string"
QUARANTINE = (
    "kafka_partition int, kafka_offset bigint, broker_time timestamp, coin string, pair string, price_usd double, "
    "source string, reject_reason string, msg_value string, day date"
)
HISTORY = (
    "id bigint, coin string, pair string, price_usd decimal(18,6), event_time timestamp, source string, "
    "ingested_at timestamp, copies bigint"
)
TICK = ["coin", "pair", "price_usd", "event_time"]
REBUILT = (
    "id bigint, coin string, pair string, price_usd decimal(18,6), event_time timestamp, "
    "vwap_1min decimal(18,6), pct_from_vwap decimal(10,4)"
)


def topic_tables(spark: SparkSession, root: str) -> TableSet:
    """``raw_ticks`` and the rejected messages, ``quarantine``, below ``root``."""
    return TableSet(spark, root, {"raw_ticks": RAW_TICKS, "quarantine": QUARANTINE}, {"quarantine": "day"})


def store_topic(tables: TableSet, feed: DataFrame) -> None:
    """Add a topic export: accepted ticks to the raw table, the others with
    their text and reason to the quarantine of their day."""
    validated = validate_ticks(decode_messages(feed, keep_text=True)).dropDuplicates(MESSAGE_ID)
    # The text is needed of rejected messages only, which are few.
    kept = validated.withColumn("msg_value", F.when(F.col("reject_reason").isNotNull(), F.col("msg_value"))).checkpoint()
    bad = rejected(kept).withColumn("day", F.to_date("broker_time"))
    earlier = tables.read("quarantine").join(F.broadcast(bad.select("day").distinct()), "day", "left_semi")
    tables.write({"raw_ticks": raw_tick_rows(kept), "quarantine": earlier.unionByName(bad.select(*earlier.columns))})


def recover_legacy_ticks(tables: TableSet) -> DataFrame:
    """Move ticks that were rejected only because they carry no pair from the
    quarantine to the raw table, and return them.

    Their pair is the coin against the dollar; every other rule applies as
    ever. Both tables change in one step, so a stop loses nothing and a rerun
    finds nothing.
    """
    quarantine = tables.read("quarantine")
    waiting = quarantine.where("reject_reason = 'missing_field' AND pair IS NULL").withColumn("msg_key", F.lit(None).cast("string"))
    complete = decode_messages(waiting).withColumn("pair", F.concat("coin", F.lit("/USD")))
    recovered = raw_tick_rows(validate_ticks(complete), keep_arrival=True).dropDuplicates(MESSAGE_ID).checkpoint()
    if not recovered.isEmpty():
        days = recovered.select(F.to_date("broker_time").alias("day")).distinct()
        rest = quarantine.join(F.broadcast(days), quarantine["day"].eqNullSafe(days["day"]), "left_semi").join(recovered, MESSAGE_ID, "left_anti")
        tables.write({"raw_ticks": recovered, "quarantine": rest}, emptied={"quarantine": days})
    return recovered.drop("broker_time")


def enriched_table(spark: SparkSession, root: str) -> TableSet:
    """The rebuilt ``tick_rows_enriched`` below ``root``."""
    return TableSet(spark, root, {"tick_rows_enriched": REBUILT}, {"tick_rows_enriched": WHOLE})


def replace_enriched_ticks(tables: TableSet, tick_rows: DataFrame) -> DataFrame:
    """Rebuild the enriched table from all raw ticks and put it in the old one's
    place in one step: until then, and if the job fails, readers see the old one."""
    tables.write({"tick_rows_enriched": rebuild_enriched_ticks(tick_rows)})
    return tables.read("tick_rows_enriched")


def tick_history(spark: SparkSession, root: str) -> TableSet:
    """The lasting ``tick_rows`` below ``root``, with every tick once."""
    return TableSet(spark, root, {"tick_rows": HISTORY})


def distinct_ticks(rows: DataFrame) -> DataFrame:
    """Each tick once, with its number of ``copies``, its earliest write time and
    its source (the default stream if unknown, the smallest of several). Rows
    that agree in coin, pair, price and event time are one tick."""
    return rows.groupBy(*TICK).agg(
        F.min(F.coalesce("source", F.lit(DEFAULT_TICK_SOURCE))).alias("source"),
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def merge_ticks(tables: TableSet, *exports: DataFrame) -> int:
    """Add the ticks of raw-tick exports that the history doesn't hold yet, and
    return their number. Ids go on from the stored ones in order of write time.

    Only stored ticks from the exports' span of event time are compared, which
    the files' statistics find without reading the others.
    """
    columns = [*TICK, "source", "ingested_at"]
    rows = exports[0].select(*columns)
    for export in exports[1:]:
        rows = rows.unionByName(export.select(*columns))
    given = distinct_ticks(rows).checkpoint()
    at = F.unix_micros("event_time")
    first, last = (F.timestamp_micros(F.lit(end)) for end in given.agg(F.min(at), F.max(at)).first())
    stored = tables.read("tick_rows")
    near = stored.where(F.col("event_time").between(first, last) | F.col("event_time").isNull())
    known = near.select(*[F.col(c).alias(f"_{c}") for c in TICK])
    new = given.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TICK], "left_anti")
    # Sorted by every column that tells ticks apart, a repeated task numbers them alike.
    order = ["ingested_at", "event_time", "coin", "pair", "price_usd"]
    start = stored.agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0] + 1
    numbered = new.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id() + F.lit(start)).checkpoint()
    if added := numbered.count():
        tables.write({"tick_rows": numbered})
    return added
