"""Snapshot cleaning, cross rates and rate-table queries on built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fxpulse.operators import rate_queries, rates
from fxpulse.operators.cross import backfill_cross_rates, cross_rate_series, snapshot_with_crosses
from tests.fixtures import landed, rate_history, sample_snapshots

D = dt.date.fromisoformat


def test_forex_drops_null_rates_and_keeps_positive(spark):
    rows = rates.clean_forex_rates(sample_snapshots(spark)).collect()
    pairs = {r.currency_pair: r for r in rows}
    assert set(pairs) == {"EUR/USD", "EUR/GBP", "EUR/JPY"}
    assert all(r.rate is not None and r.rate > 0 for r in rows)
    assert pairs["EUR/USD"].rate_date == D("2024-01-15") and pairs["EUR/USD"].base == "EUR"
    assert pairs["EUR/USD"].ingested_at == dt.datetime(2024, 1, 15, 8, 0)


def test_crypto_drops_null_amount(spark):
    rows = {r.currency_pair: r for r in rates.clean_crypto_rates(sample_snapshots(spark)).collect()}
    assert set(rows) == {"BTC/USD", "ETH/USD"}
    assert rows["BTC/USD"].rate == Decimal("45000.500000") and rows["BTC/USD"].rate_date == D("2024-01-15")


def test_ingest_crosses_from_snapshot(spark):
    forex = rates.clean_forex_rates(sample_snapshots(spark))
    got = {r.currency_pair: r for r in rates.ingest_cross_rates(forex).collect()}
    assert got["GBP/USD"].rate == Decimal("1.270588")
    assert got["USD/JPY"].rate == Decimal("148.611111")
    assert got["GBP/USD"].source == "frankfurter_derived" and got["GBP/USD"].base == "GBP"


def test_unify_shape_and_one_stamp(spark):
    snaps = sample_snapshots(spark)
    forex = rates.clean_forex_rates(snaps)
    unified = rates.unify_daily_rates(forex.unionByName(rates.clean_crypto_rates(snaps)))
    assert unified.count() == 5
    assert {"currency_pair", "base", "quote", "rate", "rate_date", "source"} <= set(unified.columns)
    assert unified.select("transformed_at").distinct().count() == 1


def test_rejects_cover_every_dropped_entry(spark):
    # Dirty documents made up for the test.
    docs = landed(
        spark,
        [
            ("frankfurter/2024-02-01.json", '{"base": "EUR", "date": "2024-02-01", "rates": {"USD": NaN, "GBP": "abc", "JPY": -1, "CHF": "0.95", "CAD": ""}}', None),
            ("frankfurter/2024-02-02.json", '{"base": "EUR", "rates": {', None),
            ("coinbase/2024-02-01.json", '{"rates": {"BTC": {"amount": "NaN"}, "ETH": "x", "SOL": {"amount": "0"}, "ADA": {"base": "ADA"}}}', None),
            ("coinbase/2024-02-02.json", '{"base": "USD"}', None),
        ],
    )
    kept_fx = {r.currency_pair for r in rates.clean_forex_rates(docs).collect()}
    assert kept_fx == {"EUR/CHF"}
    assert rates.clean_crypto_rates(docs).count() == 0
    rejects = {(r.object_key, r.entry_key): r.reason for r in rates.snapshot_rate_rejects(docs).collect()}
    assert rejects == {
        ("frankfurter/2024-02-01.json", "USD"): "not_numeric",
        ("frankfurter/2024-02-01.json", "GBP"): "not_numeric",
        ("frankfurter/2024-02-01.json", "JPY"): "not_positive",
        ("frankfurter/2024-02-01.json", "CAD"): "not_numeric",
        ("frankfurter/2024-02-02.json", None): "malformed_document",
        ("coinbase/2024-02-01.json", "BTC"): "not_numeric",
        ("coinbase/2024-02-01.json", "ETH"): "missing_value",
        ("coinbase/2024-02-01.json", "SOL"): "not_positive",
        ("coinbase/2024-02-01.json", "ADA"): "missing_value",
        ("coinbase/2024-02-02.json", None): "no_rates",
    }


def test_latest_version_wins(spark):
    later = dt.datetime(2024, 1, 15, 9, 0, tzinfo=dt.timezone.utc)
    docs = landed(
        spark,
        [
            ("frankfurter/2024-01-15.json", '{"date": "2024-01-15", "rates": {"USD": 1.0}}', None),
            ("frankfurter/2024-01-15.json", '{"date": "2024-01-15", "rates": {"USD": 2.0}}', later),
        ],
    )
    assert [r.rate for r in rates.clean_forex_rates(docs).collect()] == [Decimal("2.000000")]


def _typed(spark, extra=()):
    return rates.typed_rate_history(rate_history(spark, extra))


def test_daily_change_against_the_previous_calendar_day(spark):
    typed = _typed(spark)
    new = typed.where("currency_pair = 'EUR/USD'").select("currency_pair", "rate", "rate_date")
    got = {r.rate_date: r.pct_change for r in rates.daily_rate_change(new, typed).collect()}
    assert got == {
        D("2024-01-11"): None,
        D("2024-01-12"): Decimal("10.0000"),
        D("2024-01-15"): None,
        D("2024-01-16"): Decimal("11.1111"),
    }


def test_daily_change_formula(spark):
    new = spark.createDataFrame([("EUR/USD", Decimal("1.10"), D("2024-01-15"))], "currency_pair string, rate decimal(18,6), rate_date date")
    hist = spark.createDataFrame(
        [(1, "EUR/USD", Decimal("1.00"), D("2024-01-14"), None), (2, "EUR/USD", Decimal("0.50"), D("2024-01-14"), None)],
        "id long, currency_pair string, rate decimal(18,6), rate_date date, transformed_at timestamp_ntz",
    )
    rows = rates.daily_rate_change(new, hist).collect()
    assert len(rows) == 1 and rows[0].pct_change == Decimal("120.0000")


def test_ingest_crosses_need_all_legs(spark):
    typed = _typed(spark).withColumn("run_date", F.col("rate_date"))
    got = {(r.rate_date, r.currency_pair) for r in rates.ingest_cross_rates(typed).collect()}
    assert got == {
        (D("2024-01-11"), "GBP/USD"), (D("2024-01-11"), "USD/JPY"),
        (D("2024-01-15"), "GBP/USD"), (D("2024-01-15"), "USD/JPY"),
    }


def test_cross_series(spark):
    rows = cross_rate_series(_typed(spark), "2024-01-16", 30, rules=[("GBP/USD", "EUR/USD", "EUR/GBP")]).orderBy("rate_date").collect()
    assert [r.rate for r in rows] == [Decimal("1.250000"), Decimal("1.375000"), Decimal("1.270588")]
    assert [r.pct_change for r in rows] == [None, Decimal("10.0000"), Decimal("-7.5936")]


def test_backfill_adds_missing_crosses_once(spark):
    typed = _typed(spark)
    added = backfill_cross_rates(typed)
    got = sorted((r.currency_pair, r.rate_date) for r in added.collect())
    assert got == [
        ("GBP/USD", D("2024-01-11")), ("GBP/USD", D("2024-01-12")), ("GBP/USD", D("2024-01-15")),
        ("USD/JPY", D("2024-01-11")), ("USD/JPY", D("2024-01-15")),
    ]
    after = typed.unionByName(added.withColumn("id", F.lit(None).cast("long")))
    assert backfill_cross_rates(after).count() == 0


def test_latest_day_and_latest_per_pair(spark):
    typed = _typed(spark)
    day = rate_queries.latest_day_rates(typed).collect()
    assert [(r.currency_pair, r.rate_date) for r in day] == [("EUR/USD", D("2024-01-16"))]
    latest = {r.currency_pair: r.rate_date for r in rate_queries.latest_rates(typed).collect()}
    assert latest == {"EUR/USD": D("2024-01-16"), "EUR/GBP": D("2024-01-15"), "EUR/JPY": D("2024-01-15")}
    stale = {r.currency_pair: r.days_stale for r in rate_queries.stale_rate_pairs(rate_history(spark)).collect()}
    assert stale == {"EUR/GBP": 1, "EUR/JPY": 1}


def test_snapshot_completion(spark):
    snap = {r.currency_pair: r for r in snapshot_with_crosses(rate_queries.latest_rates(_typed(spark))).collect()}
    assert snap["GBP/USD"].rate == Decimal("1.411765") and snap["GBP/USD"].rate_date == D("2024-01-16")
    assert snap["USD/JPY"].rate == Decimal("133.750000") and snap["USD/JPY"].id is None
    assert snap["GBP/USD"].source == "derived_frankfurter"


def test_nan_text_cleanup_is_idempotent_and_audited(spark):
    # NaN spellings as an export might hold them (made up).
    extra = [
        ("EUR/USD", "EUR", "USD", "1.0", " NaN", "nan", D("2024-01-16"), "frankfurter", None, None),
        ("EUR/CAD", "EUR", "CAD", "1.5", "NAN", "", D("2024-01-10"), "frankfurter", None, None),
    ]
    hist = rate_history(spark, extra)
    once = rates.rate_nan_cleanup(hist)
    twice = rates.rate_nan_cleanup(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    audit = {r.scope: (r.prev_nan, r.pct_nan, r.both_nan) for r in rate_queries.nan_audit(hist).collect()}
    assert audit == {"all": (2, 1, 1), "latest_date": (1, 1, 1)}
    typed = {r.currency_pair + str(r.rate_date): r for r in rates.typed_rate_history(hist).collect()}
    assert typed["EUR/CAD2024-01-10"].pct_change is None


def test_dedupe_and_duplicate_audit(spark):
    extra = [("EUR/USD", "EUR", "USD", "1.300000", None, None, D("2024-01-16"), "frankfurter", None, None)]
    typed = _typed(spark, extra)
    kept = {(r.currency_pair, r.rate_date): r.rate for r in rates.dedupe_rates_keep_last(typed).collect()}
    assert kept[("EUR/USD", D("2024-01-16"))] == Decimal("1.300000")
    audit = rates.duplicate_rate_audit(typed).collect()
    assert [(r.rows, r.distinct_rates) for r in audit] == [(2, 2)]


def test_coerce_numeric_ignores_absent_columns(spark):
    from fxpulse.functions.numeric import coerce_numeric

    df = spark.createDataFrame([("1.5", "x"), ("abc", None)], "a string, b string")
    out = coerce_numeric(df, ["a", "missing"], fill=0).collect()
    assert [r.a for r in out] == [1.5, 0.0] and [r.b for r in out] == ["x", None]
