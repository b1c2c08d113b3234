"""The dashboard's reads over small built tables, with the values they must show."""

import datetime as dt
from decimal import Decimal as D

import pytest

from fxpulse.operators import health, rate_queries, tick_queries
from fxpulse.schemas import RATES, TICK_ROWS, TICK_ROWS_ENRICHED

NOW = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 3, 10)


def at(minutes, seconds=0):
    """An instant so long before NOW."""
    return NOW - dt.timedelta(minutes=minutes, seconds=seconds)


def shown(minutes, seconds=0):
    """The same, as collected rows hold it."""
    return at(minutes, seconds).replace(tzinfo=None)


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [
        (1, "BTC", 100.0, None, at(200), at(199)),
        (2, "BTC", 101.0, 0.5, at(180), at(180, -4)),  # on the edge of three hours
        (3, "BTC", 102.0, -1.5, at(10), at(10, -2)),
        (4, "BTC", 103.0, 2.0, at(10), at(4)),  # the same instant, a later row
        (5, "ETH", 10.0, None, at(45), at(5)),  # written on the edge of five minutes
        (6, "ETH", 11.0, 1.0, at(31), None),
        (7, "SOL", 1.005, 0.0, at(2), at(3)),  # written before its own time
        (8, "SOL", 1.0, None, at(90), at(3, 30)),
        (9, "XRP", 0.5, None, at(1), at(1)),
    ]
    rows = [(i, c, f"{c}/USD", D(str(p)), None, None if g is None else D(str(g)), e, w) for i, c, p, g, e, w in rows]
    return spark.createDataFrame(rows, TICK_ROWS_ENRICHED)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(1, "BTC", at(3), at(2)), (2, "BTC", at(2), at(1, 59)), (3, "ETH", at(9), at(5)), (4, "ETH", at(9), None), (5, "ETH", at(9), at(6))]
    return spark.createDataFrame([(i, c, f"{c}/USD", D(1), e, None, w) for i, c, e, w in rows], TICK_ROWS)


@pytest.fixture(scope="module")
def rates(spark):
    rows = [
        (1, "EUR/USD", "1.10", None, 0, "forex"),
        (2, "EUR/GBP", "0.88", "-0.5", 0, "forex"),
        (3, "EUR/JPY", "165", None, 1, "forex"),
        (4, "BTC/USD", "60000", "3", 0, "crypto"),
        (5, "BTC/USD", "50000", "1", 2, "crypto"),
        (6, "BTC/USD", "55000", "9", 2, "crypto"),  # loaded later, so it counts
        (7, "EUR/USD", "1.00", None, 30, "forex"),
        (8, "EUR/USD", "0.90", None, 31, "forex"),
        (9, None, "7", None, 0, "forex"),
        (10, "GBP/USD", "1.20", "0.1", 40, "forex"),
    ]
    rows = [
        (i, p, p and p[:3], p and p[4:], D(r), None, c and D(c), DAY - dt.timedelta(days=d), s, None, dt.datetime(2024, 3, 11, 0, i))
        for i, p, r, c, d, s in rows
    ]
    return spark.createDataFrame(rows, RATES)


def ids(df):
    return [r.id for r in df.collect()]


def test_series_of_one_coin(enriched):
    assert ids(tick_queries.coin_tick_series(enriched, "BTC", NOW, 180)) == [2, 3, 4]


def test_only_silent_coins_get_the_longer_series(enriched):
    rows = tick_queries.tick_series_with_fallback(enriched, NOW, ["BTC", "ETH", "SOL"]).collect()
    assert [(r.id, r.lookback_minutes) for r in rows] == [(3, 30), (4, 30), (5, 60), (6, 60), (7, 30)]


def test_newest_ticks_first(enriched):
    assert ids(tick_queries.recent_ticks(enriched, 4)) == [9, 7, 4, 3]
    assert ids(tick_queries.recent_ticks(enriched, 30, coin="ETH")) == [6, 5]
    assert ids(tick_queries.latest_ticks(enriched, 3)) == [9, 7, 4]


def test_recent_writes(enriched, raw):
    assert tick_queries.recent_tick_count(raw, NOW).first()[0] == 1  # exactly two minutes ago is too old
    rows = sorted(map(tuple, tick_queries.recent_coin_stats(enriched, NOW).collect()))
    assert rows == [("BTC", 1, D("103.00")), ("SOL", 2, D("1.00")), ("XRP", 1, D("0.50"))]


def test_timeline_of_writes(enriched):
    rows = [tuple(r) for r in tick_queries.ops_timeline(enriched, NOW, 120).select("minute", "writes_per_min", "ingest_lag_s").collect()]
    lag_of_old = (90 - 3.5) * 60
    want = [(10, 1, 2.0), (5, 1, 2400.0), (4, 2, (360 + lag_of_old) / 2), (3, 1, 0.0), (1, 1, 0.0)]
    assert rows == [(shown(m), n, lag) for m, n, lag in want]


def test_counters_and_status(spark, enriched, raw, rates):
    counters = health.health_counters(spark, raw, enriched, rates, NOW)
    assert tuple(counters.first()) == (3, shown(1, 59), 5, shown(1), DAY, 4)
    status = health.stream_health_status(counters, NOW).first()
    assert (status.kafka_status, status.consumer_status, status.airflow_last_run) == ("Healthy", "Running", "success")
    assert (status.last_tick_delay_s, status.consumer_lag, status.uptime_pct) == (60.0, 0, 99.9)
    empty = health.health_counters(spark, raw.limit(0), enriched.limit(0), rates.limit(0), NOW)
    assert tuple(empty.first()) == (0, None, 0, None, None, 0)
    status = health.stream_health_status(empty, NOW).first()
    assert (status.kafka_status, status.consumer_status, status.airflow_last_run) == ("No data", "Waiting", "pending")
    assert (status.last_tick_delay_s, status.consumer_lag, status.uptime_pct) == (0.0, 0, 0.0)


def test_writes_that_one_table_lacks(spark, enriched, raw):
    rows = tick_queries.tick_rows_consistency(raw, enriched.where("id IN (3, 9)")).collect()
    got = {(r[0], r[1]): tuple(r)[2:4] for r in rows}
    want = {("BTC", 3): (1, 0), ("BTC", 2): (1, 0), ("ETH", 9): (3, 0), ("BTC", 10): (0, 1), ("XRP", 1): (0, 1)}
    assert got == {(coin, shown(m)): n for (coin, m), n in want.items()}


def test_watched_pairs(rates):
    latest = [tuple(r) for r in rate_queries.watchlist_latest(rates).collect()]
    assert latest == [(4, "BTC/USD", None, D("3.0000"), "crypto")]
    assert ids(rate_queries.watchlist_history(rates)) == [4, 5, 6, 10]


def test_series_of_one_pair(rates):
    assert ids(rate_queries.pair_rate_series(rates, "EUR/USD", DAY, 30)) == [7, 1]


def test_changes_against_the_row_before(rates):
    rows = rate_queries.pair_row_change(rates).where("prev_rate IS NOT NULL").orderBy("currency_pair", "rate_date").collect()
    assert [(r.currency_pair, r.rate, r.prev_rate, r.pct_change) for r in rows] == [
        ("BTC/USD", D(60000), D(55000), D("9.0909")),
        ("EUR/USD", D("1"), D("0.9"), D("11.1111")),
        ("EUR/USD", D("1.1"), D("1"), D("10.0000")),
    ]


def test_snapshot_and_its_mean_change(rates):
    snapshot = rate_queries.rate_snapshot(rates.where("currency_pair IS NOT NULL"), 10)
    assert [(r.currency_pair, r.rate) for r in snapshot.where("source IN ('forex', 'crypto')").collect()][:5] == [
        ("BTC/USD", D(60000)), ("EUR/GBP", D("0.88")), ("EUR/JPY", D(165)), ("EUR/USD", D("1.1")), ("GBP/USD", D("1.2"))
    ]
    changes = [abs(r.pct_change) for r in snapshot.collect() if r.pct_change is not None]
    assert float(rate_queries.mean_abs_change(snapshot).first()[0]) == pytest.approx(float(sum(changes) / len(changes)), abs=1e-4)


def test_derived_series_only_without_stored_rows(rates):
    rows = rate_queries.rate_series_or_derived(rates, DAY, 30, ["EUR/USD", "GBP/USD"]).collect()
    got = sorted((r.requested, r.rate_date, r.rate, r.id) for r in rows)
    month_ago = DAY - dt.timedelta(days=30)
    assert got == [("EUR/USD", month_ago, D("1"), 7), ("EUR/USD", DAY, D("1.1"), 1), ("GBP/USD", DAY, D("1.25"), None)]


def test_missing_pairs_of_each_day(rates):
    rows = rate_queries.rate_day_coverage(rates, ["EUR/USD", "BTC/USD"]).collect()
    ago = {(DAY - r.rate_date).days: set() for r in rows}
    for r in rows:
        ago[(DAY - r.rate_date).days].add(r.missing_pair)
    both = {"EUR/USD", "BTC/USD"}
    assert ago == {1: both, 2: {"EUR/USD"}, 30: {"BTC/USD"}, 31: {"BTC/USD"}, 40: both}


def test_kpis_and_cards(spark, enriched, rates):
    live, daily = tick_queries.latest_ticks(enriched, 3), rate_queries.latest_rates(rates.where("id IN (1, 2, 4)"))
    row = health.overview_kpis(spark, live, daily).first()
    assert (row.live_assets, row.batch_pairs, row.stream_rows, row.batch_rows) == (3, 3, 3, 3)
    assert (float(row.avg_stream_gap), float(row.avg_batch_change)) == (1.0, 1.75)
    assert (row.latest_stream_time, row.latest_batch_date) == (shown(1), DAY)
    cards = health.market_board(live, daily, 2).collect()
    assert sorted(r.board for r in cards) == ["daily", "daily", "live", "live"]
    assert {r.pair for r in cards} == {"XRP/USD", "SOL/USD", "BTC/USD", "EUR/GBP"}
