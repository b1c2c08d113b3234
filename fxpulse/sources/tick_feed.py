"""Decode raw messages of the price topic into typed tick fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpulse.functions import json as J

STRING_FIELDS = ("coin", "pair", "timestamp", "source")
MESSAGE_ID = ["kafka_partition", "kafka_offset"]

DECODED_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "msg_key",
    "broker_time",
    "coin",
    "price_usd",
    "pair",
    "timestamp_text",
    "source",
    "malformed",
]


def decode_messages(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed tick fields and a ``malformed`` flag for each message row.

    A message is malformed when its value is null, not JSON or not a JSON
    object, when ``price_usd`` is present and neither a number (NaN and
    Infinity count) nor null, or when coin, pair, timestamp or source is
    present and neither a string nor null. Malformed rows carry null tick
    fields; extra fields are ignored. Works on batch and streaming input. Each
    message is parsed once, also if later steps filter by its fields.
    ``keep_text`` also keeps ``msg_value``.
    """
    text = F.col("msg_value")
    doc = F.col("_doc")
    strict = F.col("_strict")
    price = J.field(doc, "price_usd")
    well_formed = (
        text.isNotNull()
        & J.is_object(doc)
        & (J.is_absent_or_null(price) | J.is_number(price))
    )
    for name in STRING_FIELDS:
        value = J.field(doc, name)
        well_formed = well_formed & (J.is_absent_or_null(value) | J.is_string(value))

    # Numbers come from the variant; a NaN or Infinity token (present only when
    # the strict parse failed) is read by the JSON reader that understands it.
    price_value = F.when(
        strict.isNull(),
        F.from_json(text, "price_usd double").getField("price_usd"),
    ).otherwise(F.try_variant_get(doc, "$.price_usd", "double"))

    def text_field(name: str) -> Column:
        return F.try_variant_get(doc, f"$.{name}", "string")

    fields = F.struct(
        F.when(F.col("_ok"), text_field("coin")).alias("coin"),
        F.when(F.col("_ok"), price_value).alias("price_usd"),
        F.when(F.col("_ok"), text_field("pair")).alias("pair"),
        F.when(F.col("_ok"), text_field("timestamp")).alias("timestamp_text"),
        F.when(F.col("_ok"), text_field("source")).alias("source"),
        (~F.col("_ok")).alias("malformed"),
    )
    return (
        messages.withColumn("_strict", F.try_parse_json(text))
        .withColumn("_doc", F.coalesce(strict, J.parse_json_relaxed(text)))
        .withColumn("_ok", well_formed)
        .select(
            "kafka_partition",
            "kafka_offset",
            "msg_key",
            "broker_time",
            # Filters don't move below a generator, where they would parse all over again.
            F.inline(F.array(fields)),
            *(["msg_value"] if keep_text else []),
        )
    )


def decode_tick_feed(feed: DataFrame) -> DataFrame:
    """One decoded row per message of a batch topic export.

    Rows repeated in full (same partition and offset) are one message; a value
    redelivered at another offset is a message of its own. Messages are parsed
    where they are read and copies collapsed afterwards: the shuffle moves
    compact typed fields instead of raw text, and the aggregate stops later
    filters from pulling the parse into more than one operator. An input with
    fewer splits than the cluster has cores is spread first, so parsing never
    runs in a handful of tasks.
    """
    cores = feed.sparkSession.sparkContext.defaultParallelism
    if feed.rdd.getNumPartitions() < cores:
        feed = feed.repartition(cores)
    return decode_messages(feed).dropDuplicates(MESSAGE_ID)
