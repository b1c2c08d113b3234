"""Tick validation and projection into the stored row shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpulse.functions import json as J
from fxpulse.functions.numeric import is_number_text
from fxpulse.functions.times import parse_iso_instant
from fxpulse.schemas import PRICE

# Coins the live consumer tracks.
TRACKED_COINS = ("BTC", "ETH", "SOL")
DEFAULT_TICK_SOURCE = "coinbase_stream"

REJECT_REASONS = ("malformed", "missing_field", "invalid_price", "unknown_coin", "bad_timestamp")


def validate_ticks(decoded: DataFrame, coins: Sequence[str] = TRACKED_COINS) -> DataFrame:
    """Give every decoded message its first reject reason, or null if accepted.

    In order: malformed; missing_field (coin, price_usd, pair or timestamp
    absent or null); invalid_price (<= 0, NaN or infinite); unknown_coin (not
    exactly one of ``coins``); bad_timestamp (not ISO-8601 starting with
    yyyy-MM-dd). Accepted rows get ``event_time``; an absent source becomes
    the default stream source. One output row per input row, with ``msg_value``
    if the input has it.
    """
    price = F.col("price_usd")
    parsed = parse_iso_instant(F.col("timestamp_text"))
    missing = (
        F.col("coin").isNull() | price.isNull() | F.col("pair").isNull() | F.col("timestamp_text").isNull()
    )
    bad_price = (price <= 0) | F.isnan(price) | (price == F.lit(float("inf")))
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(bad_price, F.lit("invalid_price"))
        .when(~F.col("coin").isin(*coins), F.lit("unknown_coin"))
        .when(parsed.isNull(), F.lit("bad_timestamp"))
    )
    return decoded.select(
        "kafka_partition",
        "kafka_offset",
        "broker_time",
        "coin",
        "pair",
        "price_usd",
        F.coalesce(F.col("source"), F.lit(DEFAULT_TICK_SOURCE)).alias("source"),
        F.when(reason.isNull(), parsed).alias("event_time"),
        reason.alias("reject_reason"),
        *[c for c in decoded.columns if c == "msg_value"],
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """The quarantine: rejected messages with their reason."""
    return validated.where(F.col("reject_reason").isNotNull())


def raw_tick_rows(validated: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Accepted ticks in the raw row shape, price as decimal(18,6) half up."""
    cols = [
        "kafka_partition",
        "kafka_offset",
        "coin",
        "pair",
        F.col("price_usd").try_cast(PRICE).alias("price_usd"),
        "event_time",
        "source",
    ]
    if keep_arrival:
        cols.append("broker_time")
    return accepted(validated).select(*cols)


def tick_reject_counts(validated: DataFrame) -> DataFrame:
    """Rejected messages per UTC day of broker time and reason."""
    return (
        rejected(validated)
        .groupBy(F.to_date("broker_time").alias("day"), "reject_reason")
        .agg(F.count_distinct("kafka_partition", "kafka_offset").alias("messages"))
    )


def spot_amounts(responses: DataFrame) -> DataFrame:
    """The price that each successful spot-price response holds, as text.

    Only status 200 with a JSON object body whose ``data`` object has an
    ``amount`` that is a string or number holding a finite decimal. Rows
    repeated under one response id count once.
    """
    doc = J.parse_json_relaxed(F.col("body"))
    data = J.field(doc, "data")
    amount = J.field(data, "amount")
    text = F.trim(J.as_text(amount))
    usable = J.is_object(doc) & J.is_object(data) & (J.is_string(amount) | J.is_number(amount)) & is_number_text(text)
    return (
        responses.dropDuplicates(["response_id"])
        .where(F.col("status_code") == 200)
        .select("response_id", "coin", "requested_at", F.when(usable, text).alias("amount"))
        .where(F.abs(F.col("amount").try_cast("double")) < float("inf"))
    )


def spot_quotes_to_ticks(responses: DataFrame, source: str = DEFAULT_TICK_SOURCE) -> DataFrame:
    """Ticks from successful spot-price responses (see ``spot_amounts``),
    stamped with the fetch time; the coin is the response row's own coin."""
    return spot_amounts(responses).select(
        "response_id",
        "coin",
        F.col("amount").try_cast("double").alias("price_usd"),
        F.concat("coin", F.lit("/USD")).alias("pair"),
        F.col("requested_at").alias("event_time"),
        F.lit(source).alias("source"),
    )


def tick_messages(ticks: DataFrame) -> DataFrame:
    """Topic messages for ticks: key is the coin, value a JSON tick object.

    The timestamp is ISO-8601 in UTC with microseconds and a +00:00 offset, the
    form the stream decoder reads back.
    """
    stamp = F.date_format(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    value = F.to_json(
        F.struct(
            F.col("coin"),
            F.col("price_usd"),
            F.col("pair"),
            stamp.alias("timestamp"),
            F.col("source"),
        ),
        {"ignoreNullFields": "false"},
    )
    return ticks.select("response_id", F.col("coin").alias("msg_key"), value.alias("msg_value"))
