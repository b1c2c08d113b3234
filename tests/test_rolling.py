"""Trailing means: the fixture ticks and a brute-force comparison."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fxpulse.operators.rolling import trailing_mean_arrival_buffer, trailing_mean_event_time
from fxpulse.streaming.tick_stream import buffer_means

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# (arrival seq, second, price): ties, a gap, and a late tick.
FIXTURE = [(1, 0, 100), (2, 10, 110), (3, 60, 120), (4, 61, 130), (5, 61, 140), (6, 200, 150), (7, 100, 70), (8, 210, 160)]
EVENT_TIME = [None, "105", "110", "120", "125", None, "115", "155"]
EVENT_PCT = [None, "4.7619", "9.0909", "8.3333", "12.0000", None, "-39.1304", "3.2258"]
BUFFER = [None, "105", "110", "120", "125", None, "110", "126.666667"]
BUFFER_PCT = [None, "4.7619", "9.0909", "8.3333", "12.0000", None, "-36.3636", "26.3158"]


def _ticks(spark, rows, coin="BTC"):
    data = [(coin, s, BASE + dt.timedelta(seconds=sec), Decimal(str(p))) for s, sec, p in rows]
    return spark.createDataFrame(data, "coin string, seq long, event_time timestamp, price_usd decimal(18,6)")


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.mark.parametrize("bucket", [60, 90, 900])
def test_event_time_frame_fixture(spark, bucket):
    out = trailing_mean_event_time(_ticks(spark, FIXTURE), ["seq"], bucket_seconds=bucket).orderBy("seq").collect()
    assert [r.vwap_1min for r in out] == [_dec(v) for v in EVENT_TIME]
    assert [r.pct_from_vwap for r in out] == [_dec(v) for v in EVENT_PCT]


@pytest.mark.parametrize("bucket", [60, 90, 900])
def test_arrival_buffer_fixture(spark, bucket):
    out = trailing_mean_arrival_buffer(
        _ticks(spark, FIXTURE), ["seq"], F.floor(F.col("seq") / 3), bucket_seconds=bucket
    ).orderBy("seq").collect()
    assert [r.vwap_1min for r in out] == [_dec(v) for v in BUFFER]
    assert [r.pct_from_vwap for r in out] == [_dec(v) for v in BUFFER_PCT]


def _fifo(rows, window):
    """The live consumer's rule, one tick at a time."""
    buf, out = [], {}
    for seq, sec, price in sorted(rows):
        while buf and buf[0][0] < sec - window:
            buf.pop(0)
        buf.append((sec, Decimal(str(price))))
        out[seq] = None if len(buf) < 2 else (sum(p for _, p in buf) / len(buf)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return out


def _frame(rows, window):
    out = {}
    for seq, sec, price in rows:
        frame = [p for s2, t2, p in rows if sec - window <= t2 <= sec and (t2, s2) <= (sec, seq)]
        out[seq] = None if len(frame) < 2 else (sum(Decimal(str(p)) for p in frame) / len(frame)).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )
    return out


def _random_ticks(seed, n=300):
    rnd = random.Random(seed)
    rows, t = [], 0
    for seq in range(1, n + 1):
        t += rnd.choice([0, 0, 1, 3, 7, 20, 45, 130])
        late = rnd.random() < 0.1
        sec = max(0, t - rnd.randint(1, 400)) if late else t
        rows.append((seq, sec, round(rnd.uniform(1, 500), rnd.choice([0, 2, 6]))))
    return rows


@pytest.mark.parametrize("seed,bucket", [(1, 120), (2, 60), (3, None)])
def test_both_rules_match_brute_force(spark, seed, bucket):
    rows = _random_ticks(seed)
    df = _ticks(spark, rows)
    ev = {r.seq: r.vwap_1min for r in trailing_mean_event_time(df, ["seq"], bucket_seconds=bucket).collect()}
    buf = {
        r.seq: r.vwap_1min
        for r in trailing_mean_arrival_buffer(df, ["seq"], F.floor(F.col("seq") / 37), bucket_seconds=bucket).collect()
    }
    assert ev == _frame(rows, 60)
    assert buf == _fifo(rows, 60)


def test_vectorised_buffer_step_carries_state():
    rows = _random_ticks(7, 200)
    want = _fifo(rows, 60)
    t_buf, m_buf, got = [], [], {}
    for chunk in (rows[:50], rows[50:51], rows[51:140], rows[140:]):
        t_new = [sec * 1_000_000 for _, sec, _ in chunk]
        m_new = [int(Decimal(str(p)) * 1_000_000) for _, _, p in chunk]
        import numpy as np

        arrays = [np.array(x, dtype=np.int64) for x in (t_buf, m_buf, t_new, m_new)]
        means, enough, front = buffer_means(*arrays, 60_000_000)
        for (seq, _, _), m, known in zip(chunk, means.tolist(), enough):
            got[seq] = Decimal(m) / Decimal(1_000_000) if known else None
        t_all, m_all = t_buf + t_new, m_buf + m_new
        t_buf, m_buf = t_all[front:], m_all[front:]
    assert got == want


def test_means_of_huge_prices_are_exact():
    import numpy as np

    m = [999_999_999_999_999_999 - i * i for i in range(50)]
    means, _, _ = buffer_means(np.zeros(0, np.int64), np.zeros(0, np.int64), np.arange(50), np.array(m), 60_000_000)
    assert means.tolist()[1:] == [(2 * sum(m[: i + 1]) + i + 1) // (2 * (i + 1)) for i in range(1, 50)]


def test_bucket_width_follows_density(spark):
    from fxpulse.operators.rolling import suggest_bucket_seconds

    # 1,001 ticks over 1,000 seconds for the densest coin.
    rows = [("BTC", i, BASE + dt.timedelta(seconds=i), Decimal(1)) for i in range(1001)]
    rows += [("ETH", i, BASE + dt.timedelta(seconds=10 * i), Decimal(1)) for i in range(10)]
    df = spark.createDataFrame(rows, "coin string, seq long, event_time timestamp, price_usd decimal(18,6)")
    assert suggest_bucket_seconds(df, "event_time", 60, rows_per_bucket=300) == int(300 / (1001 / 1000))
    assert suggest_bucket_seconds(df, "event_time", 60, rows_per_bucket=10) == 60
    assert suggest_bucket_seconds(df, "event_time", 60, rows_per_bucket=10**9) == 86_400
