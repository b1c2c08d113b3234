"""Each report with a SQL statement returns the rows the SQL states, at sf0.01
and on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from fxpulse.plans import reports, sql
from tests.compare import rows_of_duck, rows_of_spark, same_rows
from tests.conftest import tables_dir

# Reports whose SQL ends in an ORDER BY that fixes every row's position.
ORDERED = {
    "recent_ticks",
    "recent_coin_ticks",
    "latest_ticks",
    "latest_day_rates",
    "ops_timeline",
    "watchlist_latest",
    "watchlist_history",
    "pair_rate_series",
    "coin_tick_series",
    "tick_series_with_fallback",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_report_matches_sql(spark, duck, name, scale):
    df = getattr(reports, name)(spark, tables_dir(scale))
    got = rows_of_spark(df)
    want = rows_of_duck(duck(scale), sql.load(name))
    assert len(got) == len(want), (len(got), len(want))
    if not same_rows(got, want, ordered=name in ORDERED):
        diff = [(g, w) for g, w in zip(sorted(got, key=str), sorted(want, key=str)) if g != w][:5]
        raise AssertionError(f"{name} differs, e.g. {diff}")
