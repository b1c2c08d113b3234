"""Batch jobs over the rate and tick tables.

Every job stages what it computed from a table before replacing partitions of
that same table (``DataFrame.checkpoint`` into the shared checkpoint folder),
so the write never reads the files it overwrites and a lost executor costs a
recomputation, not a corrupt table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxpulse.functions import json as J
from fxpulse.functions.numeric import decimal_from_text, is_nan_text, pct_change, positive_or_null
from fxpulse.functions.times import as_day
from fxpulse.operators.cross import backfill_cross_rates
from fxpulse.operators.rate_history import checked_changes, missing_coin_rates, wrong_changes
from fxpulse.operators.rates import (
    cleaned_daily_rates,
    daily_rate_change,
    rate_nan_cleanup,
    snapshot_rate_rejects,
    typed_rate_history,
)
from fxpulse.operators.rolling import trailing_mean_arrival_buffer
from fxpulse.operators.ticks import TRACKED_COINS
from fxpulse.schemas import RATE_COLUMNS, RATE_HISTORY_TEXT, RATES
from fxpulse.sources.documents import CRYPTO_PREFIX, FOREX_PREFIX
from fxpulse.sources.sinks import (
    RATE_PARTITIONS,
    append_partitions,
    import_rates,
    read_rates,
    read_text_rates,
    write_rates,
    write_text_rates,
)

log = logging.getLogger(__name__)

TEXT_COLUMNS = [f.name for f in RATE_HISTORY_TEXT.fields]
LOAD_COLUMNS = [c for c in RATE_COLUMNS if c != "id"]


def _stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- import


@dataclass
class ImportResult:
    table: DataFrame
    unusable_rates: DataFrame


def import_rate_history(spark: SparkSession, history: DataFrame, rates_path: str) -> ImportResult:
    """Migrate the exported rate table into the typed, partitioned rate table.

    Numeric text becomes decimals with NaN and unusable text as null; no row
    is dropped or merged. Rows whose rate became null are reported.
    """
    typed = typed_rate_history(history)
    import_rates(typed, rates_path)
    table = read_rates(spark, rates_path)
    unusable = history.where(F.col("rate").isNotNull() & decimal_from_text(F.col("rate")).isNull()).select(
        "id", "currency_pair", "rate_date", "source", F.col("rate").alias("rate_text")
    )
    return ImportResult(table, unusable)


# ------------------------------------------------------------ one day's load


@dataclass
class LoadResult:
    written: DataFrame
    rejects: DataFrame
    missing_documents: list[str]


def _documents_of_day(landed: DataFrame, run_date: dt.date) -> DataFrame:
    return landed.where(F.col("object_key").endswith(f"/{run_date.isoformat()}.json"))


def daily_rates_load(
    spark: SparkSession,
    landed: DataFrame,
    rates_path: str,
    run_date: dt.date | str,
    transformed_at: Column | None = None,
) -> LoadResult:
    """Load one run date's forex and crypto snapshots into the rate table.

    Cleans both snapshots, derives the ingest cross rates, attaches the stored
    previous-day rate and change, and replaces each (rate_date, source)
    partition the run writes; other partitions stay. Rerunning gives the same
    table apart from transform times. Dropped rates and missing or unusable
    documents are reported.
    """
    day = as_day(run_date)
    docs = _documents_of_day(landed, day)
    stamp = transformed_at if transformed_at is not None else F.localtimestamp()
    cleaned = _stage(cleaned_daily_rates(docs))
    # A day's documents carry few rate dates; naming the days before them
    # keeps the scan to those partitions of the table.
    before = [r[0] for r in cleaned.select(F.date_sub("rate_date", 1)).distinct().collect() if r[0]]
    table = read_rates(spark, rates_path).where(F.col("rate_date").isin(before))
    rows = daily_rate_change(cleaned, table).withColumn("transformed_at", stamp)
    written = _stage(rows.select(*LOAD_COLUMNS))
    write_rates(written.withColumn("id", F.lit(None).cast("long")), rates_path)

    present = {r.object_key for r in docs.select("object_key").distinct().collect()}
    missing = [
        f"{prefix}{day.isoformat()}.json"
        for prefix in (FOREX_PREFIX, CRYPTO_PREFIX)
        if f"{prefix}{day.isoformat()}.json" not in present
    ]
    for key in missing:
        log.warning("no landed document %s", key)
    return LoadResult(written, snapshot_rate_rejects(docs), missing)


# ------------------------------------------------------------ all days in order


def _rank(written: Column, run: Column, transformed_at: Column, row_id: Column) -> Column:
    """Preference among previous-rate candidates: rows written by a run beat
    stored rows; then the latest run; then latest transformed_at (nulls
    last) and highest id."""
    return F.struct(
        written.alias("written"), run.alias("run"), transformed_at.alias("transformed_at"), row_id.alias("id")
    ).alias("_rank")


def daily_rates_backfill(
    spark: SparkSession,
    landed: DataFrame,
    rates_path: str,
    transformed_at: Column | None = None,
) -> DataFrame:
    """Load every landed run date in ascending order, as one plan.

    Equal to running the daily load date after date: a row's previous rate is
    the pair's rate on the day before in the table the earlier runs left. For
    the queried (date, source) partition, the latest earlier run that wrote it
    decides; if none did, the stored row with the latest transformed_at (nulls
    last), then highest id. A run's rows beat stored rows, and when several
    runs write one partition the latest replaces the others. All lookups are
    equi-joins on (run, date, source, pair) or windows over one partition's few
    writes, so no step gathers a whole pair or day in one task.

    Returns the final rows of every written partition with the run that wrote
    them, and replaces those partitions in the table.
    """
    stamp = transformed_at if transformed_at is not None else F.localtimestamp()
    table = read_rates(spark, rates_path)
    rows = _stage(cleaned_daily_rates(landed))

    writes = rows.select("rate_date", "source", "run_date").distinct()
    queries = rows.select(F.col("run_date").alias("_r"), F.date_sub("rate_date", 1).alias("_pd")).distinct()
    partitions = (
        writes.select(F.col("rate_date").alias("_pd"), F.col("source").alias("_ps"))
        .unionByName(table.select(F.col("rate_date").alias("_pd"), F.col("source").alias("_ps")))
        .distinct()
    )
    asks = queries.join(partitions, "_pd")
    events = asks.select("_pd", "_ps", F.col("_r").alias("_run"), F.lit(0).alias("_kind"), F.lit(None).cast("date").alias("_w")).unionByName(
        writes.select(
            F.col("rate_date").alias("_pd"),
            F.col("source").alias("_ps"),
            F.col("run_date").alias("_run"),
            F.lit(1).alias("_kind"),
            F.col("run_date").alias("_w"),
        )
    )
    before = Window.partitionBy("_pd", "_ps").orderBy("_run", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    visible = (
        events.withColumn("_wr", F.last("_w", ignorenulls=True).over(before))
        .where(F.col("_kind") == 0)
        .select(F.col("_run").alias("_r"), "_pd", "_ps", "_wr")
    )
    from_runs = visible.where(F.col("_wr").isNotNull()).join(
        rows.select(
            F.col("run_date").alias("_wr"),
            F.col("rate_date").alias("_pd"),
            F.col("source").alias("_ps"),
            "currency_pair",
            F.col("rate").alias("_cand"),
        ),
        ["_wr", "_pd", "_ps"],
    ).select("_r", "_pd", "currency_pair", "_cand", _rank(F.lit(1), F.col("_wr"), F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("long")))
    stored = table.select(
        F.col("rate_date").alias("_sd"),
        F.col("source").alias("_ss"),
        "currency_pair",
        F.col("rate").alias("_cand"),
        "transformed_at",
        "id",
    )
    # Stored rows without a source still count as the previous rate.
    untouched = visible.where(F.col("_wr").isNull())
    from_table = untouched.join(
        stored, (untouched["_pd"] == stored["_sd"]) & untouched["_ps"].eqNullSafe(stored["_ss"])
    ).select("_r", "_pd", "currency_pair", "_cand", _rank(F.lit(0), F.lit(None).cast("date"), F.col("transformed_at"), F.col("id")))
    prev = (
        from_runs.unionByName(from_table)
        .groupBy("_r", "_pd", "currency_pair")
        .agg(F.max_by("_cand", "_rank").alias("_prev"))
    )
    last_run = writes.groupBy("rate_date", "source").agg(F.max("run_date").alias("run_date"))
    final = (
        rows.join(last_run, ["rate_date", "source", "run_date"], "left_semi")
        .join(
            prev.withColumnRenamed("currency_pair", "_pp"),
            (F.col("run_date") == F.col("_r"))
            & (F.date_sub("rate_date", 1) == F.col("_pd"))
            & (F.col("currency_pair") == F.col("_pp")),
            "left",
        )
        .withColumn("prev_rate", positive_or_null(F.col("_prev")))
        .withColumn("pct_change", pct_change(F.col("rate"), F.col("prev_rate")))
        .withColumn("transformed_at", stamp)
        .select("run_date", *LOAD_COLUMNS)
    )
    staged = _stage(final)
    write_rates(staged.withColumn("id", F.lit(None).cast("long")), rates_path)
    return staged


# ---------------------------------------------------------------- repair


def _in_partitions(table: DataFrame, affected: DataFrame) -> DataFrame:
    """The table's rows in the partitions that ``affected`` names. Null-safe:
    rows without a date or source live in the default partition."""
    named = affected.select(*[F.col(c).alias(f"_{c}") for c in RATE_PARTITIONS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RATE_PARTITIONS]
    return table.join(named, same, "left_semi")


def clear_nan_changes(spark: SparkSession, text_rates_path: str) -> DataFrame:
    """Set NaN text in prev_rate and pct_change of a stored rate table to null,
    rewriting only the partitions that hold such text. Returns one row with the
    numbers of cleared values."""
    table = read_text_rates(spark, text_rates_path)
    affected = table.where(is_nan_text(F.col("prev_rate")) | is_nan_text(F.col("pct_change"))).select(*RATE_PARTITIONS).distinct()
    counts = _stage(
        table.agg(
            F.count_if(is_nan_text(F.col("prev_rate"))).alias("prev_nan_cleared"),
            F.count_if(is_nan_text(F.col("pct_change"))).alias("pct_nan_cleared"),
        )
    )
    repaired = _stage(rate_nan_cleanup(_in_partitions(table, affected)).select(*TEXT_COLUMNS))
    write_text_rates(repaired, text_rates_path)
    return counts


def append_missing_crosses(spark: SparkSession, text_rates_path: str, transformed_at: Column | None = None) -> DataFrame:
    """Append the cross rows missing on dates whose legs exist to a stored rate
    table, and return them. A rerun finds none."""
    table = typed_rate_history(read_text_rates(spark, text_rates_path))
    added = _stage(backfill_cross_rates(table, transformed_at=transformed_at))
    numbers = {c: F.col(c).cast("string") for c in ("rate", "prev_rate", "pct_change")}
    as_text = added.withColumns({"id": F.lit(None).cast("long"), **numbers})
    append_partitions(as_text.select(*TEXT_COLUMNS), text_rates_path, RATE_PARTITIONS)
    return added


def refresh_rate_changes(spark: SparkSession, rates_path: str) -> DataFrame:
    """Correct previous rates and changes in the typed rate table that no longer
    match its rates, and return the corrected rows with their old and new
    values. Only partitions that hold such rows are written; a rerun finds none."""
    table = read_rates(spark, rates_path)
    wrong = _stage(wrong_changes(table))
    affected = wrong.select(*RATE_PARTITIONS).distinct()
    right = {"new_prev_rate": "prev_rate", "new_pct_change": "pct_change"}
    write_rates(_stage(checked_changes(_in_partitions(table, affected), table).withColumnsRenamed(right).select(*RATE_COLUMNS)), rates_path)
    return wrong


def recover_coin_rates(spark: SparkSession, responses: DataFrame, rates_path: str, transformed_at: Column | None = None) -> DataFrame:
    """Append the coin rates that the typed rate table lacks and raw price
    responses hold, and return them. A rerun finds none. Their changes, and
    those of the days after them, come with ``refresh_rate_changes``."""
    found = _stage(missing_coin_rates(responses, read_rates(spark, rates_path)))
    stamp = transformed_at if transformed_at is not None else F.localtimestamp()
    unknown = {c: F.lit(None) for c in ("id", "prev_rate", "pct_change")}
    rows = found.withColumns({**unknown, "transformed_at": stamp})
    typed = [F.col(f.name).cast(f.dataType) for f in RATES.fields]
    append_partitions(rows.select(*typed), rates_path, RATE_PARTITIONS)
    return found


def rates_repair(spark: SparkSession, text_rates_path: str, transformed_at: Column | None = None) -> DataFrame:
    """Repair a stored rate table that keeps numbers as text: clear NaN changes,
    then append missing cross rows. Returns one report row. A second run
    changes nothing and reports zeros."""
    counts = clear_nan_changes(spark, text_rates_path)
    cleaned = _stage(read_text_rates(spark, text_rates_path).select("rate_date", "prev_rate", "pct_change"))
    added = append_missing_crosses(spark, text_rates_path, transformed_at)

    # The repaired table is the cleaned table plus the appended cross rows,
    # which hold no NaN text, so both figures come from frames already staged.
    after = cleaned.unionByName(
        added.select("rate_date", F.lit(None).cast("string").alias("prev_rate"), F.lit(None).cast("string").alias("pct_change"))
    )
    summary = after.agg(
        F.struct(
            F.max("rate_date").alias("latest"),
            F.count_if(is_nan_text(F.col("prev_rate")) | is_nan_text(F.col("pct_change"))).alias("remaining"),
        )
    ).scalar()
    latest, remaining = summary.getField("latest"), summary.getField("remaining")
    added_by = added.groupBy().agg(
        F.count_if(F.col("currency_pair") == "GBP/USD").alias("gbp_usd_added"),
        F.count_if(F.col("currency_pair") == "USD/JPY").alias("usd_jpy_added"),
    )
    return counts.select(
        latest.alias("latest_rate_date"),
        "prev_nan_cleared",
        "pct_nan_cleared",
        added_by.select("gbp_usd_added").scalar().alias("gbp_usd_added"),
        added_by.select("usd_jpy_added").scalar().alias("usd_jpy_added"),
        remaining.alias("nan_remaining"),
    )


# ------------------------------------------------------- snapshot documents


def crypto_snapshot_entries(responses: DataFrame, coins: Sequence[str] = TRACKED_COINS) -> DataFrame:
    """Per UTC day and tracked coin, the data object of the latest successful
    response; only days on which every coin has one."""
    doc = J.parse_json_relaxed(F.col("body"))
    data = J.field(doc, "data")
    ok = (F.col("status_code") == 200) & J.is_object(doc) & J.is_object(data)
    entry = F.struct(
        F.try_variant_get(data, "$.amount", "string").alias("amount"),
        F.try_variant_get(data, "$.base", "string").alias("base"),
        F.try_variant_get(data, "$.currency", "string").alias("currency"),
    )
    per_coin = (
        responses.dropDuplicates(["response_id"])
        .where(F.col("coin").isin(*coins))
        .select(F.to_date("requested_at").alias("run_date"), "coin", "requested_at", "response_id", F.when(ok, entry).alias("_e"))
        .where(F.col("_e").isNotNull())
        .groupBy("run_date", "coin")
        .agg(F.max_by("_e", F.struct("requested_at", "response_id")).alias("_e"))
    )
    complete = per_coin.groupBy("run_date").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == len(coins))
    return per_coin.join(complete, "run_date", "left_semi").select("run_date", "coin", "_e.amount", "_e.base", "_e.currency")


def _ingest_time(ingested_at: Column | None) -> Column:
    return ingested_at if ingested_at is not None else F.date_format(F.localtimestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def crypto_snapshot_documents(entries: DataFrame, ingested_at: Column | None = None, source: str = "coinbase") -> DataFrame:
    """One snapshot document (``source``, ``run_date``, ``body``) per day of
    ``crypto_snapshot_entries``; null amounts stay in it as nulls."""
    rates = F.map_from_entries(F.collect_list(F.struct("coin", F.struct("amount", "base", "currency"))))
    body = F.struct("rates", F.lit("USD").alias("base"), _ingest_time(ingested_at).alias("_ingested_at"), F.lit(source).alias("_source"))
    return (
        entries.groupBy("run_date")
        .agg(rates.alias("rates"))
        .select(F.lit(source).alias("source"), "run_date", F.to_json(body, {"ignoreNullFields": "false"}).alias("body"))
    )


#: The members that landing adds, as text after or before another member.
_ADDED = r'"(?:_ingested_at|_source)"\s*:\s*(?:"(?:[^"\\]|\\.)*"|null)'


def forex_snapshot_documents(payloads: DataFrame, ingested_at: Column | None = None, source: str = "frankfurter") -> DataFrame:
    """One snapshot document per ``run_date`` and rate-service answer ``body``:
    the answer's own text with the time and source of the ingest added, so that
    every member stays as it was given. Answers that are no JSON objects or have
    no rates object give none; of several for one day the greatest text is taken,
    so reruns agree."""
    doc = J.parse_json_relaxed(F.col("body"))
    own = F.regexp_replace(F.regexp_replace("body", r",\s*" + _ADDED, ""), _ADDED + r"\s*,", "")
    added = F.to_json(F.struct(_ingest_time(ingested_at).alias("_ingested_at"), F.lit(source).alias("_source")))
    return (
        payloads.where(J.is_object(doc) & J.is_object(J.field(doc, "rates")))
        .groupBy("run_date")
        .agg(F.max("body").alias("body"))
        .select(
            F.lit(source).alias("source"),
            "run_date",
            F.concat(F.regexp_replace(own, r"\}\s*\z", ", "), F.substr(added, F.lit(2))).alias("body"),
        )
    )


# ------------------------------------------------------- enriched tick rebuild


def rebuild_enriched_ticks(
    tick_rows: DataFrame,
    window_seconds: int = 60,
    bucket_seconds: int | None = None,
    ids_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Recompute the trailing mean and deviation of every stored raw tick by
    the live consumer's FIFO buffer rule, in id (arrival) order per coin.
    Arrival buckets are id ranges, so their size holds at any scale."""
    ticks = tick_rows.select("id", "coin", "pair", "price_usd", "event_time")
    return trailing_mean_arrival_buffer(
        ticks,
        arrival=["id"],
        arrival_bucket=F.floor(F.col("id") / F.lit(ids_per_bucket)),
        window_seconds=window_seconds,
        bucket_seconds=bucket_seconds,
    ).select("id", "coin", "pair", "price_usd", "event_time", "vwap_1min", "pct_from_vwap")
