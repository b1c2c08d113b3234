"""Read queries over the daily rate table: latest values, series, watchlists
and audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.functions.numeric import is_nan_text, mean_abs, pct_change
from fxpulse.functions.times import as_day
from fxpulse.operators.cross import cross_rate_series, snapshot_with_crosses
from fxpulse.operators.rates import CROSS_RULES, latest_per_pair_and_date
from fxpulse.schemas import RATE_COLUMNS

# Pairs the repair and verification reports watch.
WATCHED_PAIRS = ("BTC/USD", "ETH/USD", "SOL/USD", "GBP/USD", "USD/JPY")
# Pairs the dashboard's series chart offers.
SERIES_PAIRS = ("EUR/USD", "GBP/USD", "USD/JPY", "BTC/USD", "ETH/USD", "SOL/USD")


def _max_date(rates: DataFrame):
    """Scalar subquery: the table-wide latest rate date (planned once, then
    used as a literal filter, so no join or broadcast is needed)."""
    return rates.select(F.max("rate_date")).scalar()


def latest_rate_date(rates: DataFrame) -> DataFrame:
    return rates.agg(F.max("rate_date").alias("latest_rate_date"))


def on_latest_date(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("rate_date") == _max_date(rates))


def latest_day_rates(typed: DataFrame, limit: int = 10) -> DataFrame:
    """Rows on the table-wide latest date by source, pair and id; limited."""
    return on_latest_date(typed).orderBy(
        F.asc_nulls_first("source"), F.asc_nulls_first("currency_pair"), F.asc_nulls_first("id")
    ).limit(limit)


def latest_rates(typed: DataFrame) -> DataFrame:
    """Newest row of every pair: greatest rate_date, then transformed_at (nulls
    last), then id; sorted by source and pair. A partial aggregate per pair."""
    newest = F.max_by(F.struct(*RATE_COLUMNS), F.struct("rate_date", "transformed_at", "id"))
    return (
        typed.groupBy("currency_pair")
        .agg(newest.alias("r"))
        .select("r.*")
        .orderBy(F.asc_nulls_first("source"), F.asc_nulls_first("currency_pair"))
    )


def stale_rate_pairs(rates: DataFrame) -> DataFrame:
    """Pairs whose newest rate is older than the table's latest date."""
    latest = _max_date(rates)
    return (
        rates.where(F.col("currency_pair").isNotNull() & F.col("rate_date").isNotNull())
        .groupBy("currency_pair")
        .agg(F.max("rate_date").alias("last_rate_date"))
        .where(F.col("last_rate_date") < latest)
        .withColumn("days_stale", F.date_diff(latest, F.col("last_rate_date")).cast("int"))
    )


def watchlist_latest(typed: DataFrame, pairs: Sequence[str] = WATCHED_PAIRS) -> DataFrame:
    return (
        on_latest_date(typed)
        .where(F.col("currency_pair").isin(*pairs))
        .select("id", "currency_pair", "prev_rate", "pct_change", "source")
        .orderBy("currency_pair", "id")
    )


def watchlist_history(typed: DataFrame, pairs: Sequence[str] = WATCHED_PAIRS) -> DataFrame:
    return (
        typed.where(F.col("currency_pair").isin(*pairs))
        .select(*RATE_COLUMNS)
        .orderBy(F.desc("rate_date"), "currency_pair", "id")
    )


def pair_rate_series(typed: DataFrame, pair: str, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """One pair's rows dated on or after as_of - days (no upper bound)."""
    start = F.date_sub(F.lit(as_day(as_of)), days)
    return (
        typed.where((F.col("currency_pair") == pair) & (F.col("rate_date") >= start))
        .select(*RATE_COLUMNS)
        .orderBy("rate_date", "id")
    )


def pair_row_change(typed: DataFrame) -> DataFrame:
    """Change of every pair against its previous stored row, across gaps.

    One row per (pair, date) first, so a pair's series is bounded by its
    number of dates; the lag then runs per pair.
    """
    daily = latest_per_pair_and_date(
        typed.where(F.col("currency_pair").isNotNull() & F.col("rate_date").isNotNull())
    )
    order = Window.partitionBy("currency_pair").orderBy("rate_date")
    return (
        daily.withColumn("prev_rate", F.lag("rate").over(order))
        .withColumn("pct_change", pct_change(F.col("rate"), F.col("prev_rate")))
        .select("currency_pair", "rate_date", "rate", "prev_rate", "pct_change")
    )


def rate_series_or_derived(
    typed: DataFrame,
    as_of: dt.date | str,
    days: int = 30,
    pairs: Sequence[str] = SERIES_PAIRS,
    rules: Sequence[tuple[str, str, str]] = CROSS_RULES,
) -> DataFrame:
    """Stored rows of each requested pair in the lookback; a cross pair with
    no stored row there gets its derived series instead, never a mix."""
    start = F.date_sub(F.lit(as_day(as_of)), days)
    cols = ["requested", "id", "currency_pair", "rate", "prev_rate", "pct_change", "rate_date", "source"]
    direct = (
        typed.where(F.col("currency_pair").isin(*pairs) & (F.col("rate_date") >= start))
        .withColumn("requested", F.col("currency_pair"))
        .select(*cols)
    )
    wanted_rules = [r for r in rules if r[0] in pairs]
    if not wanted_rules:
        return direct
    derived = (
        cross_rate_series(typed, as_of, days, wanted_rules)
        .withColumn("requested", F.col("currency_pair"))
        .withColumn("id", F.lit(None).cast("long"))
        .join(direct.select("requested").distinct(), "requested", "left_anti")
        .select(*cols)
    )
    return direct.unionByName(derived)


def rate_snapshot(typed: DataFrame, limit: int = 10) -> DataFrame:
    """The dashboard snapshot: latest row per pair plus missing cross rows,
    first ``limit`` rows by source and pair."""
    completed = snapshot_with_crosses(latest_rates(typed))
    return completed.orderBy(F.asc_nulls_first("source"), F.asc_nulls_first("currency_pair")).limit(limit)


def mean_abs_change(snapshot: DataFrame) -> DataFrame:
    return snapshot.agg(mean_abs(F.col("pct_change")).alias("avg_batch_change"))


def nan_audit(history: DataFrame) -> DataFrame:
    """Counts of NaN text in prev_rate, pct_change and both, over the whole
    table and over its latest date, in one pass."""
    prev_nan = is_nan_text(F.col("prev_rate"))
    pct_nan = is_nan_text(F.col("pct_change"))
    on_latest = F.coalesce(F.col("rate_date") == _max_date(history), F.lit(False))

    def counts(cond):
        return [
            F.count_if(cond & prev_nan),
            F.count_if(cond & pct_nan),
            F.count_if(cond & prev_nan & pct_nan),
        ]

    a = counts(F.lit(True))
    b = counts(on_latest)
    row = history.agg(
        *[c.alias(f"a{i}") for i, c in enumerate(a)],
        *[c.alias(f"b{i}") for i, c in enumerate(b)],
    )
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.col("a0").alias("prev_nan"), F.col("a1").alias("pct_nan"), F.col("a2").alias("both_nan")),
        F.struct(F.lit("latest_date").alias("scope"), F.col("b0").alias("prev_nan"), F.col("b1").alias("pct_nan"), F.col("b2").alias("both_nan")),
    )
    return row.select(F.inline(scopes))


# Pairs a complete day of the rate table holds: the EUR legs, the two crosses
# and the tracked coins.
EXPECTED_DAILY_PAIRS = ("EUR/USD", "EUR/GBP", "EUR/JPY", "GBP/USD", "USD/JPY", "BTC/USD", "ETH/USD", "SOL/USD")


def rate_day_coverage(rates: DataFrame, expected: Sequence[str] = EXPECTED_DAILY_PAIRS) -> DataFrame:
    """For every stored rate date, the expected pairs with no row that day.

    Each date is paired with the fixed expected list by exploding the list on
    the date's row (bounded by the list, never a join against the dates), then
    present (date, pair) rows are removed with an anti join.
    """
    dates = rates.where(F.col("rate_date").isNotNull()).select("rate_date").distinct()
    wanted = dates.select("rate_date", F.explode(F.array(*[F.lit(p) for p in expected])).alias("missing_pair"))
    present = rates.select("rate_date", F.col("currency_pair").alias("missing_pair"))
    return wanted.join(present, ["rate_date", "missing_pair"], "left_anti")


def pair_risk_profile(changes: DataFrame, market: str = "BTC/USD") -> DataFrame:
    """How risky each pair has been, from the rows of ``pair_row_change``:
    number and sample standard deviation of its changes, its worst fall from a
    peak in percent, and the correlation of its changes with those of ``market``
    on the same dates. Figures that too few or constant values give are null."""
    to_date = Window.partitionBy("currency_pair").orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.when(F.col("rate") > 0, F.col("rate").cast("double"))
    moves = F.col("pct_change").cast("double")
    of_market = changes.where(F.col("currency_pair") == market).select(F.col("rate_date").alias("_date"), moves.alias("_market"))
    rows = changes.select("currency_pair", "rate_date", moves.alias("_own"), ((rate / F.max(rate).over(to_date) - 1) * 100).alias("_fall"))
    rows = rows.join(of_market, F.col("rate_date") == F.col("_date"), "left")
    both = F.col("_own").isNotNull() & F.col("_market").isNotNull()
    own, other = F.when(both, F.col("_own")), F.when(both, F.col("_market"))
    spread = F.stddev_pop(own) * F.stddev_pop(other)
    return rows.groupBy("currency_pair").agg(
        F.count("_own").alias("changes"),
        F.when(F.count("_own") > 1, F.stddev_samp("_own")).alias("volatility"),
        F.min("_fall").alias("worst_fall_pct"),
        F.when((F.min(own) < F.max(own)) & (F.min(other) < F.max(other)), F.try_divide(F.covar_pop(own, other), spread)).alias("btc_correlation"),
    )
