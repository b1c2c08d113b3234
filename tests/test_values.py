"""Edge cases of parsing and rounding, with expected values."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fxpulse.functions.json import parse_json_relaxed
from fxpulse.functions.numeric import coerce_numeric
from fxpulse.functions.times import parse_iso_date, parse_iso_instant
from fxpulse.operators.cross import _cross_change
from fxpulse.operators.rolling import trailing_mean_arrival_buffer
from fxpulse.operators.ticks import spot_quotes_to_ticks


def test_json_with_repeated_keys_and_far_nan_tokens(spark):
    texts = ['{"a": 1, "a": 2}', '{"a":' + " " * 40 + "NaN}", "[NaN,-Infinity, NaN]", '{"a": NaN', '{"a": "NaN"}']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, t string")
    doc = parse_json_relaxed(F.col("t"))
    got = df.select("i", doc.isNotNull().alias("ok"), F.try_variant_get(doc, "$.a", "string").alias("a")).orderBy("i").collect()
    assert [r.ok for r in got] == [True, True, True, False, True]
    assert (got[0].a, got[4].a) == ("2", "NaN")


def test_times_reject_a_trailing_line_feed(spark):
    df = spark.createDataFrame([("2024-01-15T08:00:00+00:00\n", "2024-01-15\n"), ("2024-01-15T08:00", "2024-01-15")], "t string, d string")
    got = df.select(parse_iso_instant(F.col("t")).isNull(), parse_iso_date(F.col("d")).isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_coerced_numbers_hold_no_nan(spark):
    df = spark.createDataFrame([("NaN",), ("x",), ("1.5",), (None,)], "v string")
    assert [r.v for r in coerce_numeric(df, ["v", "absent"], fill=0).collect()] == [0.0, 0.0, 1.5, 0.0]
    assert [r.v for r in coerce_numeric(df, ["v"]).collect()] == [None, None, 1.5, None]


def test_spot_amounts_of_any_size(spark):
    import datetime as dt

    amounts = ["1e21", "0.00000000001234567891", " 5 ", "n/a", "NaN", "1e999", "12d", None]
    at = dt.datetime(2025, 1, 1)
    rows = [
        (i, "BTC", at, 200, '{"data": {"amount": ' + (f'"{a}"' if a else "null") + "}}", 1) for i, a in enumerate(amounts)
    ]
    df = spark.createDataFrame(rows, "response_id long, coin string, requested_at timestamp, status_code int, body string, attempt int")
    got = {r.response_id: r.price_usd for r in spot_quotes_to_ticks(df).collect()}
    assert got == {0: 1e21, 1: 1.234567891e-11, 2: 5.0}


def test_cross_changes_are_rounded_once(spark):
    rng = random.Random(5)
    rate = lambda: Decimal(rng.randint(500_000, 200_000_000)).scaleb(-6)
    rows = [tuple(rate() for _ in range(4)) for _ in range(5000)]
    rows = [r for r in rows if abs(r[0] * r[3] / (r[1] * r[2])) < 9000]
    rows.append((Decimal("1.043756"), Decimal("0.845960"), Decimal("1.057956"), Decimal("0.802149")))
    df = spark.createDataFrame(rows, "n decimal(18,6), d decimal(18,6), pn decimal(18,6), pd decimal(18,6)")
    got = df.select("*", _cross_change(*map(F.col, df.columns)).alias("change")).collect()
    assert got[-1].change == Decimal("-6.4515")
    for r in got:
        want = ((r.n * r.pd - r.d * r.pn) * 100 / (r.d * r.pn)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert r.change == want


def test_buffer_mean_after_a_tick_without_price(spark):
    import datetime as dt

    at = dt.datetime(2024, 1, 15, 8)
    rows = [(i, "BTC", p, at + dt.timedelta(seconds=s)) for i, (s, p) in enumerate([(0, None), (10, 100), (20, 102), (65, 104)])]
    df = spark.createDataFrame(rows, "n long, coin string, price_usd int, event_time timestamp")
    df = df.withColumn("price_usd", F.col("price_usd").cast("decimal(18,6)"))
    got = trailing_mean_arrival_buffer(df, ["n"], F.lit(0).cast("long")).orderBy("n").collect()
    assert [r.vwap_1min and float(r.vwap_1min) for r in got] == [None, None, 101.0, 102.0]
