"""Rates next to ticks and forex, the warehouse, and numbers of any size."""

import datetime as dt
import json
import math
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import random

from pyspark.sql import functions as F

from fxpulse.functions.json import parse_json_relaxed
from fxpulse.operators.as_of import last_at_or_before
from fxpulse.operators.prices import coin_prices_in_currencies, snapshot_stream_check
from fxpulse.operators.rate_queries import pair_risk_profile
from fxpulse.operators.rates import clean_crypto_rates, clean_forex_rates, forex_document_entries, snapshot_rate_rejects
from fxpulse.plans.warehouse import rate_warehouse, refresh_warehouse
from fxpulse.schemas import RATES
from tests.fixtures import landed

UTC = dt.timezone.utc
D = dt.date.fromisoformat


def rate_row(row_id, pair, rate, date, source="coinbase", at=1):
    stamp = None if at is None else dt.datetime(2024, 2, at)
    return (row_id, pair, None, None, rate and Decimal(rate), None, None, date and D(date), source, None, stamp)


def test_last_event_equals_brute_force(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    events = [("hot" if i % 3 else "rare", start + dt.timedelta(seconds=rng.randrange(0, 90_000, 60)), i) for i in range(600)]
    asks = [(k, start + dt.timedelta(seconds=rng.randrange(-600, 200_000, 60))) for k in ["hot", "rare", "none"] * 40]
    asks += [("hot", None), (None, start), asks[0]]
    got = last_at_or_before(
        spark.createDataFrame(asks, "coin string, at timestamp"),
        spark.createDataFrame([*events, events[5]], "coin string, event_time timestamp, n int"),
        "coin", "at", ["event_time", "n"], ["n"], 1800,
    ).collect()
    assert len(got) == len(asks)
    for row in got:
        at = row["at"] and row["at"].astimezone(UTC)
        before = [(t, n) for coin, t, n in events if coin == row.coin and at and t <= at]
        assert (row.event and row.event[1]) == (max(before)[1] if before else None)


def test_snapshot_rates_meet_their_tick(spark):
    rates = spark.createDataFrame(
        [(D("2024-01-15"), "BTC/USD", Decimal("101"), dt.datetime(2024, 1, 15, 8)), (D("2024-01-15"), "ETH/USD", Decimal("5"), None)],
        "run_date date, currency_pair string, rate decimal(18,6), ingested_at timestamp_ntz",
    )
    at = dt.datetime(2024, 1, 15, 7, 59, 58, 500_000, tzinfo=UTC)
    rows = [("BTC", at, at, 0, 1, Decimal("99")), ("BTC", at, at, 0, 2, Decimal("100")), ("BTC", at + dt.timedelta(seconds=2), at, 0, 3, Decimal("7"))]
    ticks = spark.createDataFrame(rows, "coin string, event_time timestamp, broker_time timestamp, kafka_partition int, kafka_offset bigint, price_usd decimal(18,6)")
    got = {r.currency_pair: tuple(r)[3:] for r in snapshot_stream_check(rates, ticks).collect()}
    assert got == {"BTC/USD": (Decimal(100), 1.5, Decimal(1)), "ETH/USD": (None, None, None)}


def test_coins_in_currencies_equal_brute_force(spark):
    rng, rows = random.Random(8), []
    days = [str(D("2024-01-01") + dt.timedelta(days=i)) for i in range(40)]
    for i, day in enumerate(days):
        for pair, source in (("BTC/USD", "coinbase"), ("EUR/USD", "frankfurter"), ("EUR/JPY", "frankfurter"), ("EUR/EUR", "frankfurter"), ("USD", "coinbase")):
            if rng.random() < 0.6:
                rows += [rate_row(len(rows) + k, pair, str(rng.randint(0, 9)), day, source, rng.choice([None, 1, 2])) for k in range(rng.randint(1, 2))]
    rows += [rate_row(9000, None, "1", None), rate_row(9001, "/USD", "1", days[3])]
    stands = {}
    for r in sorted(rows, key=lambda r: (r[10] is not None, r[10] or dt.datetime.min, r[0])):
        if r[1] and r[7] and r[4] and r[4] > 0:
            stands[r[8], r[1], r[7]] = float(r[4])
    want = {}
    for (source, pair, day), rate in stands.items():
        if source != "coinbase" or not pair.endswith("/USD") or pair == "/USD":
            continue
        for currency in ("EUR", "JPY"):
            leg = lambda d: 1.0 if currency == "EUR" else stands.get(("frankfurter", f"EUR/{currency}", d))
            dates = [d for s, p, d in stands if (s, p) == ("frankfurter", "EUR/USD") and d <= day and leg(d)]
            if dates:
                want[pair[:-4], currency, day] = (max(dates), rate / stands["frankfurter", "EUR/USD", max(dates)] * leg(max(dates)))
    got = coin_prices_in_currencies(spark.createDataFrame(rows, RATES)).collect()
    assert len(got) == len(want) > 20 and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_warehouse_refreshes_changed_months_only(spark):
    rows = [rate_row(i, "BTC/USD", str(i + 1), f"2024-0{1 + i // 10}-{1 + i % 10:02d}") for i in range(30)]
    rows += [rate_row(90, "BTC/USD", "77", "2024-01-01", at=9), rate_row(91, "BTC/USD", "78", "2024-01-01", at=None), rate_row(92, "BTC/USD", "0", "2024-01-20")]
    rows += [rate_row(None, "BTC/USD", "50", "2024-01-02", "coinbase"), rate_row(None, "ETH/USD", "3", "2024-03-05")]
    tables = rate_warehouse(spark, tempfile.mkdtemp(prefix="/tmp/run-"))
    frame = lambda found: spark.createDataFrame(found, RATES)
    assert refresh_warehouse(tables, frame(rows)) == [D("2024-01-01"), D("2024-02-01"), D("2024-03-01")]
    monthly = {(r.currency_pair, r.month.month): tuple(r)[2:] for r in tables.read("monthly_rates").collect()}
    prices = [77, 50, *range(3, 11)]
    mean = (Decimal(sum(prices)) / 10).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    assert monthly["BTC/USD", 1] == (77, 10, 77, 3, mean, 10) and monthly["ETH/USD", 3] == (3, 3, 3, 3, 3, 1) and len(monthly) == 4
    assert refresh_warehouse(tables, frame(rows)) == [] and tables.last_batch() == 0
    changed = [r for r in rows if r[7] and r[7].month != 3 or r[1] == "ETH/USD"] + [rate_row(None, "ETH/USD", "4", "2024-03-06")]
    assert refresh_warehouse(tables, frame(changed)) == [D("2024-03-01")]
    assert {(r.currency_pair, r.month.month) for r in tables.read("monthly_rates").collect()} == {("BTC/USD", 1), ("BTC/USD", 2), ("ETH/USD", 3)}
    # A month whose rates are all gone leaves nothing behind.
    assert refresh_warehouse(tables, frame([r for r in changed if r[7].month != 2])) == [D("2024-02-01")]
    assert tables.read("daily_rates").where("month = '2024-02-01'").count() == 0


def test_risk_of_pairs(spark):
    changes = {"BTC/USD": [None, 1, 2, 4], "X/USD": [None, -1, -2, -4], "FLAT": [None, 1, 1, 1], "ONE": [5, None, None, None]}
    rates = {"BTC/USD": [10, 8, 12, 9], "X/USD": [1, 2, 3, 4], "FLAT": [0, None, None, None], "ONE": [4, 3, 2, 1]}
    rows = [(p, D(f"2024-01-0{i + 1}"), rates[p][i], changes[p][i]) for p in changes for i in range(4)]
    frame = spark.createDataFrame(rows, "currency_pair string, rate_date date, rate int, pct_change int")
    got = {r.currency_pair: tuple(r)[1:] for r in pair_risk_profile(frame).collect()}
    assert got["BTC/USD"][0] == 3 and math.isclose(got["BTC/USD"][1], (7 / 3) ** 0.5) and math.isclose(got["BTC/USD"][2], -25)
    assert math.isclose(got["BTC/USD"][3], 1) and math.isclose(got["X/USD"][3], -1) and got["X/USD"][2] == 0
    assert got["FLAT"] == (3, 0, None, None) and got["ONE"] == (1, None, -75, None)


def crypto(amount):
    return {"rates": {"BTC": {"amount": amount}}, "_ingested_at": "2024-01-17T08:00:00"}


def test_amounts_of_any_size(spark):
    # Amounts made up for the test.
    amounts = ["0.0000000000000000001", "1e13", "0.00", "-1", "NaN", "abc", "1e5", " 2 "]
    docs = landed(spark, [(f"coinbase/2024-01-{i + 10}.json", crypto(x), None) for i, x in enumerate(amounts)])
    rates = {r.run_date.day - 10: r.rate for r in clean_crypto_rates(docs).collect()}
    assert rates == {0: 0, 1: None, 6: 100_000, 7: 2}
    reasons = {r.run_date.day - 10: r.reason for r in snapshot_rate_rejects(docs).collect()}
    assert reasons == {2: "not_positive", 3: "not_positive", 4: "not_numeric", 5: "not_numeric"}


def test_a_payload_date_with_a_line_feed_is_no_date(spark):
    docs = landed(spark, [("frankfurter/2024-01-17.json", {"date": "2024-01-15\n", "rates": {"USD": 1.1}}, None)])
    assert [r.rate_date for r in clean_forex_rates(docs).collect()] == [D("2024-01-17")]


def test_strings_keep_what_looks_like_a_token(spark):
    text = '{"p": NaN, "s": "a, NaN, b", "q": "x\\\\", "t": "\\": -Infinity, ", "u": [Infinity]}'
    row = spark.range(1).select(*[F.try_variant_get(parse_json_relaxed(F.lit(text)), f"$.{k}", "string").alias(k) for k in "psqt"]).first()
    assert (row.s, row.q, row.t) == ("a, NaN, b", "x\\", '": -Infinity, ') and row.p is not None
