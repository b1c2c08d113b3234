"""Corrections, recovery, versions and comparison of stored daily rates."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

from fxpulse.operators.rate_history import compare_rates
from fxpulse.plans.version_table import add_loads, version_tables
from fxpulse.schemas import RATES

D = dt.date.fromisoformat
UTC = dt.timezone.utc


def rate_row(row_id, pair, rate, date, at=1, source="coinbase", prev=None, change=None):
    number = lambda x: None if x is None else Decimal(x)
    stamp = None if at is None else dt.datetime(2024, 2, at)
    return (row_id, pair, None, None, number(rate), number(prev), number(change), date and D(date), source, None, stamp)


def response(row_id, coin, day, hour, amount, status=200):
    body = json.dumps({"data": {"amount": amount, "base": coin, "currency": "USD"}})
    return (row_id, coin, dt.datetime(2024, 1, day, hour, tzinfo=UTC), status, body, 1)


def test_loads_in_any_order_give_the_same_versions(spark):
    loads = [
        rate_row(1, "BTC/USD", "1", "2024-01-31", at=None), rate_row(2, "BTC/USD", "1", "2024-01-31", at=1),
        rate_row(3, "BTC/USD", "2", "2024-01-31", at=3), rate_row(4, "BTC/USD", "1", "2024-01-31", at=5),
        rate_row(5, "BTC/USD", "7", "2024-01-31", at=7), rate_row(6, "BTC/USD", "1", "2024-01-31", at=7),
        rate_row(7, "BTC/USD", None, "2024-02-01", at=2), rate_row(8, "BTC/USD", None, "2024-02-01", at=3),
        rate_row(9, None, "1", "2024-02-01"), rate_row(10, "BTC/USD", "1", "2024-02-01", source=None),
    ]
    day = lambda n: n and dt.datetime(2024, 2, n)
    want = [
        (D("2024-01-31"), 1, Decimal(1), None, day(3)), (D("2024-01-31"), 2, Decimal(2), day(3), day(5)),
        (D("2024-01-31"), 3, Decimal(1), day(5), None), (D("2024-02-01"), 1, None, day(2), None),
    ]
    for parts in ([loads], [loads[3:], loads[:2], loads[2:5]], [loads[::2], loads[1::2]]):
        tables = version_tables(spark, tempfile.mkdtemp(prefix="/tmp/run-"))
        for part in parts:
            add_loads(tables, spark.createDataFrame(part, RATES))
        got = tables.read("rate_versions").select("rate_date", "version", "rate", "valid_from", "valid_to").collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == want
        assert add_loads(tables, spark.createDataFrame(loads, RATES)) == 0


def test_tables_are_compared_by_month(spark):
    ours = [rate_row(None, "BTC/USD", "110", "2024-01-01"), rate_row(None, "BTC/USD", "5", "2024-01-02"), rate_row(None, "EUR/X", "5", "2024-01-02", source=None)]
    theirs = [
        rate_row(1, "BTC/USD", "100", "2024-01-01", at=2), rate_row(2, "BTC/USD", "1", "2024-01-01", at=1), rate_row(3, "BTC/USD", "0", "2024-01-02"),
        rate_row(4, "BTC/USD", "3", "2024-02-02"), rate_row(5, "BTC/USD", "3", "2024-02-02"),
    ]
    got = compare_rates(spark.createDataFrame(ours, RATES), spark.createDataFrame(theirs, RATES)).collect()
    assert sorted(tuple(r)[2:] for r in got) == [(D("2024-01-01"), 1, 1, 0, 10.0), (D("2024-02-01"), 0, 0, 1, None)]
    same = compare_rates(spark.createDataFrame(theirs, RATES), spark.createDataFrame(theirs, RATES)).collect()
    assert all(r.max_diff_pct == 0 and r.rebuilt_only_days == r.stored_only_days == 0 for r in same)
