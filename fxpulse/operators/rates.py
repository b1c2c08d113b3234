"""Daily rates: snapshot cleaning, ingest cross rates, day-over-day change and
the typed view of the stored rate table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpulse.functions import json as J
from fxpulse.functions.numeric import (
    decimal_from_text,
    is_nan_text,
    is_number_text,
    is_positive_text,
    nan_text_to_null,
    pct_change,
    positive_or_null,
    ratio,
)
from fxpulse.functions.times import parse_iso_date
from fxpulse.schemas import CHANGE, PRICE, RATE_COLUMNS
from fxpulse.sources.documents import (
    CRYPTO_PREFIX,
    FOREX_PREFIX,
    parsed_documents,
    rates_object,
    text_member,
)

FOREX_BASE = "EUR"
FOREX_SOURCE = "frankfurter"
CRYPTO_QUOTE = "USD"
CRYPTO_SOURCE = "coinbase"
INGEST_CROSS_SOURCE = "frankfurter_derived"

# Cross rates derived from EUR legs: (pair, numerator leg, denominator leg).
CROSS_RULES = (
    ("GBP/USD", "EUR/USD", "EUR/GBP"),
    ("USD/JPY", "EUR/JPY", "EUR/USD"),
)
# The leg whose date and ingest time the derived rows carry.
ANCHOR_LEG = "EUR/USD"

CLEAN_COLUMNS = ["run_date", "currency_pair", "base", "quote", "rate", "rate_date", "source", "ingested_at"]


# ---------------------------------------------------------------- typed table


def typed_rate_history(history: DataFrame) -> DataFrame:
    """The exported rate table with numeric text as decimals.

    rate and prev_rate become decimal(18,6), pct_change decimal(10,4), from
    trimmed text rounded half up; null, empty, NaN in any case, non-numeric and
    oversized text become null. Other columns are copied.
    """
    return history.select(
        "id",
        "currency_pair",
        "base",
        "quote",
        decimal_from_text(F.col("rate"), PRICE).alias("rate"),
        decimal_from_text(F.col("prev_rate"), PRICE).alias("prev_rate"),
        decimal_from_text(F.col("pct_change"), CHANGE).alias("pct_change"),
        "rate_date",
        "source",
        "ingested_at",
        "transformed_at",
    )


def rate_nan_cleanup(history: DataFrame) -> DataFrame:
    """prev_rate and pct_change text equal to 'nan' (trimmed, any case) become
    null; everything else is unchanged. Idempotent."""
    return history.withColumns(
        {
            "prev_rate": nan_text_to_null(F.col("prev_rate")),
            "pct_change": nan_text_to_null(F.col("pct_change")),
        }
    )


def has_nan_text(history: DataFrame) -> Column:
    return is_nan_text(F.col("prev_rate")) | is_nan_text(F.col("pct_change"))


def dedupe_rates_keep_last(typed: DataFrame) -> DataFrame:
    """One row per (currency_pair, rate_date, source): the highest id.

    A partial aggregate, so a hot key is reduced map-side before the shuffle.
    """
    last = F.max_by(F.struct(*RATE_COLUMNS), F.col("id")).alias("r")
    return typed.groupBy("currency_pair", "rate_date", "source").agg(last).select("r.*")


def duplicate_rate_audit(typed: DataFrame) -> DataFrame:
    """(pair, date, source) keys loaded more than once."""
    return (
        typed.groupBy("currency_pair", "rate_date", "source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("rate").alias("distinct_rates"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("rows") > 1)
    )


def latest_per_pair_and_date(typed: DataFrame) -> DataFrame:
    """One row per (currency_pair, rate_date): latest transformed_at (nulls
    last), then highest id. Nulls in the key group together."""
    order = F.struct("transformed_at", "id")
    return (
        typed.groupBy("currency_pair", "rate_date")
        .agg(F.max_by(F.struct(*RATE_COLUMNS), order).alias("r"))
        .select("r.*")
    )


# ------------------------------------------------------------ snapshot cleaning


def _entries(landed: DataFrame, key_prefix: str) -> DataFrame:
    """One row per rates entry of the latest valid documents under a prefix,
    plus one row per document that yields no entries for a document reason."""
    docs = parsed_documents(landed, key_prefix)
    doc = F.col("doc")
    rates = rates_object(doc)
    doc_reason = F.when(~F.col("valid"), F.lit("malformed_document")).when(rates.isNull(), F.lit("no_rates"))
    return docs.select(
        "object_key",
        "run_date",
        F.when(F.col("valid"), text_member(doc, "date")).alias("payload_date_text"),
        F.when(F.col("valid"), text_member(doc, "_ingested_at").try_cast("timestamp_ntz")).alias("ingested_at"),
        doc_reason.alias("doc_reason"),
        F.explode_outer(F.when(doc_reason.isNull(), rates)).alias("entry_key", "entry"),
    )


def _amount_check(value: Column, missing: Column) -> tuple[Column, Column]:
    """(decimal(18,6) amount, reject reason) for a number or numeric-text
    variant. The rate is rounded once, straight from the text, and null if it
    doesn't fit; whether there is a number above 0 shows in the text itself."""
    text = F.when(J.is_number(value) | J.is_string(value), F.trim(J.as_text(value)))
    reason = (
        F.when(missing, F.lit("missing_value"))
        .when(~is_number_text(text), F.lit("not_numeric"))
        .when(~is_positive_text(text), F.lit("not_positive"))
    )
    return text.try_cast(PRICE), reason


def _forex_entries(landed: DataFrame) -> DataFrame:
    e = _entries(landed, FOREX_PREFIX)
    value = F.col("entry")
    rate, reason = _amount_check(value, J.is_absent_or_null(value))
    payload_date = parse_iso_date(F.col("payload_date_text"))
    return e.select(
        "object_key",
        "run_date",
        "entry_key",
        F.coalesce(F.col("doc_reason"), F.when(F.col("entry_key").isNotNull(), reason)).alias("reason"),
        F.concat(F.lit(FOREX_BASE + "/"), F.col("entry_key")).alias("currency_pair"),
        F.lit(FOREX_BASE).alias("base"),
        F.col("entry_key").alias("quote"),
        rate.alias("rate"),
        F.coalesce(payload_date, F.col("run_date")).alias("rate_date"),
        F.lit(FOREX_SOURCE).alias("source"),
        "ingested_at",
    )


def _crypto_entries(landed: DataFrame) -> DataFrame:
    e = _entries(landed, CRYPTO_PREFIX)
    entry = F.col("entry")
    amount = J.field(entry, "amount")
    missing = ~J.is_object(entry) | J.is_absent_or_null(amount)
    rate, reason = _amount_check(amount, missing)
    return e.select(
        "object_key",
        "run_date",
        "entry_key",
        F.coalesce(F.col("doc_reason"), F.when(F.col("entry_key").isNotNull(), reason)).alias("reason"),
        F.concat(F.col("entry_key"), F.lit("/" + CRYPTO_QUOTE)).alias("currency_pair"),
        F.col("entry_key").alias("base"),
        F.lit(CRYPTO_QUOTE).alias("quote"),
        rate.alias("rate"),
        F.col("run_date").alias("rate_date"),
        F.lit(CRYPTO_SOURCE).alias("source"),
        "ingested_at",
    )


def crypto_document_entries(landed: DataFrame) -> DataFrame:
    """Entries of landed crypto snapshots as text: run date, coin, amount,
    base and currency as the document holds them."""
    docs = parsed_documents(landed, CRYPTO_PREFIX).where(F.col("valid"))
    entries = docs.select("run_date", F.explode(rates_object(F.col("doc"))).alias("coin", "entry"))
    return entries.select(
        "run_date",
        "coin",
        *[F.try_variant_get("entry", f"$.{k}", "string").alias(k) for k in ("amount", "base", "currency")],
    )


def forex_document_entries(landed: DataFrame) -> DataFrame:
    """Entries of landed forex snapshots as the document holds them: numbers in
    ``rate`` (NaN and infinite ones included), texts in ``rate_text``."""
    docs = parsed_documents(landed, FOREX_PREFIX).where(F.col("valid"))
    entries = docs.select(
        "run_date", text_member(F.col("doc"), "date").alias("payload_date"), "body", F.explode(rates_object(F.col("doc"))).alias("currency", "_entry")
    )
    number = F.when(J.is_number(F.col("_entry")), F.try_variant_get("_entry", "$", "double"))
    # A variant can't hold NaN, so non-finite numbers are read from the text.
    written = F.map_entries(F.from_json("body", "rates map<string,string>")["rates"])
    last = F.btrim(F.element_at(F.filter(written, lambda x: x["key"] == F.col("currency")), -1)["value"], F.lit('"'))
    return entries.select(
        "run_date",
        "payload_date",
        "currency",
        F.when(F.abs(number) < float("inf"), number).when(J.is_number(F.col("_entry")), last.try_cast("double")).alias("rate"),
        F.when(J.is_string(F.col("_entry")), J.as_text(F.col("_entry"))).alias("rate_text"),
    )


def _kept(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("reason").isNull() & F.col("entry_key").isNotNull()).select(*CLEAN_COLUMNS)


def clean_forex_rates(landed: DataFrame) -> DataFrame:
    """One EUR-based row per usable forex rate of each run date's snapshot.

    The base is EUR whatever the payload says; the rate date is the payload's
    date when it is a valid yyyy-MM-dd date, else the run date.
    """
    return _kept(_forex_entries(landed))


def clean_crypto_rates(landed: DataFrame) -> DataFrame:
    """One USD row per coin with a usable amount, dated the run date."""
    return _kept(_crypto_entries(landed))


def snapshot_rate_rejects(landed: DataFrame) -> DataFrame:
    """Every document or rates entry the cleaning drops, with a reason:
    malformed_document, no_rates, missing_value, not_numeric, not_positive."""
    cols = ["object_key", "run_date", "entry_key", "reason"]
    forex = _forex_entries(landed).where(F.col("reason").isNotNull()).select(*cols)
    crypto = _crypto_entries(landed).where(F.col("reason").isNotNull()).select(*cols)
    return forex.unionByName(crypto)


# ---------------------------------------------------------------- cross rates


def _cross_parts(pair: str) -> tuple[str, str]:
    base, quote = pair.split("/")
    return base, quote


def ingest_cross_rates(
    forex: DataFrame,
    rules: Sequence[tuple[str, str, str]] = CROSS_RULES,
    anchor: str = ANCHOR_LEG,
    source: str = INGEST_CROSS_SOURCE,
) -> DataFrame:
    """Cross rates for each run date that has every leg of every rule.

    One aggregation per run date gathers the legs; each rule gives one row with
    rate = numerator / denominator, half up to 6 places, dated like the anchor
    leg. A run date missing any leg gives no rows (all rules or none).
    """
    legs = sorted({leg for _, num, den in rules for leg in (num, den)} | {anchor})
    name = {leg: f"_leg{i}" for i, leg in enumerate(legs)}
    pair = F.col("currency_pair")
    per_day = forex.where(pair.isin(*legs)).groupBy("run_date").agg(
        *[F.max(F.when(pair == leg, F.col("rate"))).alias(name[leg]) for leg in legs],
        F.max(F.when(pair == anchor, F.struct("rate_date", "ingested_at"))).alias("_anchor"),
    )
    complete = per_day
    for leg in legs:
        complete = complete.where(F.col(name[leg]).isNotNull())
    derived = F.array(
        *[
            F.struct(
                F.lit(target).alias("currency_pair"),
                F.lit(_cross_parts(target)[0]).alias("base"),
                F.lit(_cross_parts(target)[1]).alias("quote"),
                ratio(F.col(name[num]), F.col(name[den])).alias("rate"),
            )
            for target, num, den in rules
        ]
    )
    return complete.select("run_date", "_anchor", F.explode(derived).alias("x")).select(
        "run_date",
        "x.currency_pair",
        "x.base",
        "x.quote",
        "x.rate",
        F.col("_anchor.rate_date").alias("rate_date"),
        F.lit(source).alias("source"),
        F.col("_anchor.ingested_at").alias("ingested_at"),
    )


def cleaned_daily_rates(landed: DataFrame) -> DataFrame:
    """Forex, ingest cross and crypto rows of every run date, by column name."""
    forex = clean_forex_rates(landed)
    return forex.unionByName(ingest_cross_rates(forex)).unionByName(clean_crypto_rates(landed))


def unify_daily_rates(cleaned: DataFrame, transformed_at: Column | None = None) -> DataFrame:
    """Stamp rows with one transform time shared by the whole run."""
    stamp = transformed_at if transformed_at is not None else F.localtimestamp()
    return cleaned.withColumn("transformed_at", stamp)


# ------------------------------------------------------------ day-over-day change


def daily_rate_change(new_rows: DataFrame, typed_history: DataFrame) -> DataFrame:
    """Attach the stored rate of the same pair on the row's own date minus one.

    History is first reduced to one row per pair and date (latest
    transformed_at, then highest id), so duplicate loads never multiply
    output rows. A null or non-positive previous rate becomes null.
    """
    prev = typed_history.groupBy(
        F.col("currency_pair").alias("_pp"), F.col("rate_date").alias("_pd")
    ).agg(F.max_by("rate", F.struct("transformed_at", "id")).alias("_prev"))
    joined = new_rows.join(
        prev,
        (F.col("currency_pair") == F.col("_pp")) & (F.date_sub(F.col("rate_date"), 1) == F.col("_pd")),
        "left",
    )
    prev_rate = positive_or_null(F.col("_prev"))
    return joined.withColumn("prev_rate", prev_rate).withColumn(
        "pct_change", pct_change(F.col("rate"), F.col("prev_rate"))
    ).drop("_pp", "_pd", "_prev")
