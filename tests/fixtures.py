"""Small tables built for the tests: sample API payloads and made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from fxpulse.schemas import LANDED_DOCUMENTS, RATE_HISTORY_TEXT

FOREX_BODY = {
    "amount": 1.0,
    "base": "EUR",
    "date": "2024-01-15",
    "rates": {"USD": 1.08, "GBP": 0.85, "JPY": 160.5, "TND": None},
    "_ingested_at": "2024-01-15T08:00:00",
    "_source": "frankfurter",
}
CRYPTO_BODY = {
    "rates": {
        "BTC": {"amount": "45000.50", "base": "BTC", "currency": "USD"},
        "ETH": {"amount": "2500.00", "base": "ETH", "currency": "USD"},
        "SOL": {"amount": None},
    },
    "base": "USD",
    "_ingested_at": "2024-01-15T08:00:00",
    "_source": "coinbase",
}
LANDED_AT = dt.datetime(2024, 1, 15, 8, 0, 30, tzinfo=dt.timezone.utc)


def landed(spark, docs):
    """docs: (object_key, body dict or raw text, landed_at or None)."""
    rows = []
    for key, body, at in docs:
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((key, key.split("/")[0], text, at or LANDED_AT))
    return spark.createDataFrame(rows, LANDED_DOCUMENTS)


def sample_snapshots(spark):
    return landed(
        spark,
        [("frankfurter/2024-01-15.json", FOREX_BODY, None), ("coinbase/2024-01-15.json", CRYPTO_BODY, None)],
    )


# Rate history: EUR/USD, EUR/GBP and EUR/JPY with gaps.
HISTORY = [
    ("2024-01-11", "1.000000", "0.800000", "150.000000"),
    ("2024-01-12", "1.100000", "0.800000", None),
    ("2024-01-15", "1.080000", "0.850000", "160.500000"),
    ("2024-01-16", "1.200000", None, None),
]


def history_rows(extra=()):
    rows, i = [], 0
    for day, usd, gbp, jpy in HISTORY:
        d = dt.date.fromisoformat(day)
        for pair, rate in (("EUR/USD", usd), ("EUR/GBP", gbp), ("EUR/JPY", jpy)):
            if rate is None:
                continue
            i += 1
            ts = dt.datetime.combine(d, dt.time(8, 0, i))
            rows.append((i, pair, "EUR", pair[4:], rate, None, None, d, "frankfurter", ts, ts))
    for r in extra:
        i += 1
        rows.append((i, *r))
    return rows


def rate_history(spark, extra=()):
    return spark.createDataFrame(history_rows(extra), RATE_HISTORY_TEXT)
