"""Read landed snapshot documents (one JSON body per source and run date)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpulse.functions import json as J
from fxpulse.functions.times import parse_iso_date

FOREX_PREFIX = "frankfurter/"
CRYPTO_PREFIX = "coinbase/"

RUN_DATE_IN_KEY = r"(\d{4}-\d{2}-\d{2})\.json$"


def run_date_of_key(object_key: Column) -> Column:
    """The yyyy-MM-dd run date in an object key's file name."""
    return parse_iso_date(F.regexp_extract(object_key, RUN_DATE_IN_KEY, 1))


def latest_versions(landed: DataFrame) -> DataFrame:
    """The latest version of each object: greatest ``landed_at``, then the
    greatest body text. A partial aggregate per key, so reruns that land many
    versions never gather in one task before being reduced."""
    newest = F.max(F.struct("landed_at", "body", "source")).alias("v")
    return landed.groupBy("object_key").agg(newest).select(
        "object_key",
        F.col("v.source").alias("source"),
        F.col("v.body").alias("body"),
        F.col("v.landed_at").alias("landed_at"),
    )


def parsed_documents(landed: DataFrame, key_prefix: str | None = None) -> DataFrame:
    """Latest versions with run date, parsed body (``doc``) and ``valid``."""
    docs = landed
    if key_prefix is not None:
        docs = docs.where(F.col("object_key").startswith(key_prefix))
    docs = latest_versions(docs)
    doc = J.parse_json_relaxed(F.col("body"))
    return (
        docs.withColumn("run_date", run_date_of_key(F.col("object_key")))
        .withColumn("doc", doc)
        .withColumn("valid", J.is_object(F.col("doc")))
    )


def rates_object(doc: Column) -> Column:
    """The body's ``rates`` object as a map of key to variant; null otherwise."""
    rates = J.field(doc, "rates")
    return F.when(J.is_object(rates), F.try_variant_get(rates, "$", "map<string,variant>"))


def text_member(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "string")


def read_snapshot_documents(landed: DataFrame) -> DataFrame:
    """One row per object key describing its latest landed version."""
    docs = parsed_documents(landed)
    doc = F.col("doc")
    valid = F.col("valid")
    rates = J.field(doc, "rates")
    rate_count = F.when(valid & J.is_object(rates), F.size(rates_object(doc)))
    return docs.select(
        "object_key",
        "source",
        "run_date",
        "landed_at",
        "valid",
        F.when(valid, text_member(doc, "base")).alias("base"),
        F.when(valid, text_member(doc, "date")).alias("payload_date"),
        F.when(valid, text_member(doc, "_ingested_at").try_cast("timestamp_ntz")).alias("ingested_at"),
        rate_count.cast("int").alias("rate_count"),
    )


def stale_forex_payloads(landed: DataFrame) -> DataFrame:
    """Valid forex snapshots whose payload date is absent, invalid or differs
    from the run date, so a load would write another day."""
    docs = parsed_documents(landed, FOREX_PREFIX).where(F.col("valid"))
    payload = parse_iso_date(text_member(F.col("doc"), "date"))
    return (
        docs.select("object_key", "run_date", payload.alias("payload_date"))
        .where(F.col("payload_date").isNull() | (F.col("payload_date") != F.col("run_date")))
        .withColumn("days_behind", F.date_diff("run_date", "payload_date").cast("int"))
    )
