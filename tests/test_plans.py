"""Plan checks over the read-only reports: no cross joins, no window over a
whole table, no row-at-a-time Python, no frame recomputed for every row."""

import re

import pytest

from fxpulse.plans import reports
from tests.conftest import tables_dir

READ_ONLY = [
    "coin_tick_series", "tick_series_with_fallback", "recent_ticks", "recent_coin_ticks", "latest_ticks",
    "recent_tick_count", "recent_coin_stats", "ops_timeline", "health_counters", "stream_health_status",
    "overview_kpis", "market_board", "read_snapshot_documents", "clean_forex_rates", "clean_crypto_rates",
    "snapshot_rate_rejects", "stale_forex_payloads", "ingest_cross_rates", "unify_daily_rates",
    "daily_rate_change", "typed_rate_history", "rate_nan_cleanup", "nan_audit", "dedupe_rates_keep_last",
    "duplicate_rate_audit", "backfill_cross_rates", "latest_rate_date", "latest_day_rates", "latest_rates",
    "stale_rate_pairs", "snapshot_with_crosses", "rate_snapshot", "mean_abs_change", "watchlist_latest",
    "watchlist_history", "pair_rate_series", "pair_row_change", "cross_rate_series", "rate_series_or_derived",
    "decode_tick_feed", "validate_ticks", "raw_tick_rows", "tick_reject_counts", "rolling_mean_ticks",
    "arrival_buffer_mean_ticks", "spot_quotes_to_ticks", "tick_feed_gaps", "rate_day_coverage",
    "tick_rows_consistency",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, name):
    plan = _plan(getattr(reports, name)(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"window without partitioning: {line[:200]}"
            moving_to_end = re.search(r"RangeFrame, (?!unboundedpreceding)[^,]+, unboundedfollowing", line)
            assert not moving_to_end, f"frame recomputed per row: {line[:200]}"
