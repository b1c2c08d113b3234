"""Feed-gap report against a direct scan of consecutive ticks."""

import datetime as dt
import random

from fxpulse.operators.tick_queries import tick_feed_gaps

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_gaps_match_consecutive_pairs(spark):
    rnd = random.Random(5)
    rows, i = [], 0
    for coin in ("BTC", "ETH", "btc"):
        t = 0
        for _ in range(400):
            t += rnd.choice([0, 5, 10, 30, 121, 200, 4000])
            i += 1
            rows.append((i, coin, BASE + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "id long, coin string, event_time timestamp")
    got = sorted((r.coin, r.gap_start, r.gap_end, r.gap_seconds) for r in tick_feed_gaps(df, 120, 600).collect())
    want = []
    for coin in ("BTC", "ETH", "btc"):
        times = sorted(t for _, c, t in rows if c == coin)
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 120:
                want.append((coin, a.replace(tzinfo=None), b.replace(tzinfo=None), (b - a).total_seconds()))
    assert got == sorted(want) and len(want) > 10
