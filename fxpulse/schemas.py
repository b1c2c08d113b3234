"""Declared schemas of the stored tables and of the rows the operators emit."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)
CHANGE = T.DecimalType(10, 4)

TICK_FEED = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), False),
        T.StructField("kafka_offset", T.LongType(), False),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_time", T.TimestampType(), False),
        T.StructField("topic", T.StringType(), False),
    ]
)

TICK_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("coin", T.StringType(), False),
        T.StructField("pair", T.StringType(), False),
        T.StructField("price_usd", PRICE, False),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TICK_ROWS_ENRICHED = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("coin", T.StringType(), False),
        T.StructField("pair", T.StringType(), False),
        T.StructField("price_usd", PRICE, False),
        T.StructField("vwap_1min", PRICE),
        T.StructField("pct_from_vwap", CHANGE),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

SPOT_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType(), False),
        T.StructField("coin", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("attempt", T.IntegerType(), False),
    ]
)

LANDED_DOCUMENTS = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("body", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

# The exported rate table: numbers are kept as the text that was exported.
RATE_HISTORY_TEXT = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("currency_pair", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("rate", T.StringType()),
        T.StructField("prev_rate", T.StringType()),
        T.StructField("pct_change", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("transformed_at", T.TimestampNTZType()),
    ]
)

# The daily rate table with declared numeric types.
RATES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("currency_pair", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("rate", PRICE),
        T.StructField("prev_rate", PRICE),
        T.StructField("pct_change", CHANGE),
        T.StructField("rate_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("transformed_at", T.TimestampNTZType()),
    ]
)

RATE_COLUMNS = [f.name for f in RATES.fields]
RAW_COLUMNS = [f.name for f in TICK_ROWS.fields]
ENRICHED_COLUMNS = [f.name for f in TICK_ROWS_ENRICHED.fields]

TABLE_SCHEMAS = {
    "tick_feed": TICK_FEED,
    "tick_rows": TICK_ROWS,
    "tick_rows_enriched": TICK_ROWS_ENRICHED,
    "spot_responses": SPOT_RESPONSES,
    "landed_documents": LANDED_DOCUMENTS,
    "rate_history": RATE_HISTORY_TEXT,
}
