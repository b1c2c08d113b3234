"""Cross rates derived from stored EUR legs: completing a latest-rate
snapshot, a daily cross series, and backfilling missing cross rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.functions.numeric import fit, pct_change, ratio
from fxpulse.functions.times import as_day
from fxpulse.operators.rates import ANCHOR_LEG, CROSS_RULES, _cross_parts
from fxpulse.schemas import CHANGE, RATE_COLUMNS

DERIVED_SOURCE = "derived_frankfurter"


def _nonzero(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def _cross_change(n: Column, d: Column, pn: Column, pd: Column) -> Column:
    """Percentage change of n/d against pn/pd from the unrounded ratios:
    (n*pd - d*pn) * 100 / (d*pn), rounded once.

    Spark keeps as many places of a quotient as its operands' precision leaves
    room for. Narrower operands, where the values fit, leave enough of them for
    the rounding to 4 places to be the only one."""
    usable = n.isNotNull() & _nonzero(d) & _nonzero(pn) & _nonzero(pd)
    change, base = n * pd - d * pn, d * pn
    narrow = F.try_divide(change.try_cast("decimal(23,12)"), base.try_cast("decimal(23,12)"))
    # Six places of the ratio are four of the percentage.
    percent = F.round(narrow, 6).try_cast("decimal(16,6)") * F.lit(100)
    return F.when(usable, fit(F.coalesce(percent, F.try_divide(change * F.lit(100), base)), CHANGE))


def snapshot_with_crosses(
    latest: DataFrame,
    rules: Sequence[tuple[str, str, str]] = CROSS_RULES,
    anchor: str = ANCHOR_LEG,
    source: str = DERIVED_SOURCE,
) -> DataFrame:
    """Add each rule's cross row missing from a one-row-per-pair snapshot.

    Only when every leg of every rule is present. rate = numerator /
    denominator (nothing is added when a rate is null or the divisor zero),
    prev_rate the ratio of the legs' previous rates, change from the unrounded
    ratios. Added rows take date and ingest time from the anchor leg, whatever
    its date, and have null id and transformed_at.
    """
    legs = sorted({leg for _, num, den in rules for leg in (num, den)} | {anchor})
    name = {leg: f"_leg{i}" for i, leg in enumerate(legs)}
    pair = F.col("currency_pair")
    leg_row = F.struct("rate", "prev_rate", "rate_date", "ingested_at")
    gathered = latest.where(pair.isin(*legs)).agg(
        F.count_distinct(pair).alias("_n_legs"),
        *[F.max(F.when(pair == leg, leg_row)).alias(name[leg]) for leg in legs],
    )
    rows = []
    for target, num, den in rules:
        n, d = F.col(f"{name[num]}.rate"), F.col(f"{name[den]}.rate")
        pn, pd = F.col(f"{name[num]}.prev_rate"), F.col(f"{name[den]}.prev_rate")
        base, quote = _cross_parts(target)
        rows.append(
            F.struct(
                F.lit(None).cast("long").alias("id"),
                F.lit(target).alias("currency_pair"),
                F.lit(base).alias("base"),
                F.lit(quote).alias("quote"),
                ratio(n, d).alias("rate"),
                F.when(_nonzero(pd), ratio(pn, pd)).alias("prev_rate"),
                _cross_change(n, d, pn, pd).alias("pct_change"),
                F.col(f"{name[anchor]}.rate_date").alias("rate_date"),
                F.lit(source).alias("source"),
                F.col(f"{name[anchor]}.ingested_at").alias("ingested_at"),
                F.lit(None).cast("timestamp_ntz").alias("transformed_at"),
            )
        )
    candidates = (
        gathered.where(F.col("_n_legs") == len(legs))
        .select(F.explode(F.array(*rows)).alias("x"))
        .select("x.*")
        .where(F.col("rate").isNotNull())
    )
    missing = candidates.join(latest.select("currency_pair"), "currency_pair", "left_anti")
    return latest.select(*RATE_COLUMNS).unionByName(missing.select(*RATE_COLUMNS))


def cross_rate_series(
    typed: DataFrame,
    as_of: dt.date | str,
    days: int = 30,
    rules: Sequence[tuple[str, str, str]] = CROSS_RULES,
    source: str = DERIVED_SOURCE,
) -> DataFrame:
    """Daily cross series from two stored legs over a lookback.

    Legs join on rate_date, every combination; rows with a null numerator or a
    null or zero denominator are dropped. Ordered by (rate_date, numerator id,
    denominator id), prev_rate is the previous row's rate and pct_change the
    change against it. The lookback bounds each rule's series, so the series
    window runs on a small input.
    """
    start = F.date_sub(F.lit(as_day(as_of)), days)
    recent = typed.where(F.col("rate_date") >= start)
    series = []
    for target, num, den in rules:
        n = recent.where(F.col("currency_pair") == num).select(
            "rate_date", F.col("id").alias("num_id"), F.col("rate").alias("_n")
        )
        d = recent.where(F.col("currency_pair") == den).select(
            "rate_date", F.col("id").alias("den_id"), F.col("rate").alias("_d")
        )
        base, quote = _cross_parts(target)
        series.append(
            n.join(d, "rate_date")
            .where(F.col("_n").isNotNull() & _nonzero(F.col("_d")))
            .select(
                F.lit(target).alias("currency_pair"),
                F.lit(base).alias("base"),
                F.lit(quote).alias("quote"),
                "num_id",
                "den_id",
                ratio(F.col("_n"), F.col("_d")).alias("rate"),
                "rate_date",
            )
        )
    out = series[0]
    for s in series[1:]:
        out = out.unionByName(s)
    order = Window.partitionBy("currency_pair").orderBy("rate_date", "num_id", "den_id")
    return (
        out.withColumn("prev_rate", F.lag("rate").over(order))
        .withColumn("pct_change", pct_change(F.col("rate"), F.col("prev_rate")))
        .select(
            "currency_pair",
            "base",
            "quote",
            "num_id",
            "den_id",
            "rate",
            "prev_rate",
            "pct_change",
            "rate_date",
            F.lit(source).alias("source"),
            F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
            F.lit(None).cast("timestamp_ntz").alias("transformed_at"),
        )
    )


def backfill_cross_rates(
    typed: DataFrame,
    rules: Sequence[tuple[str, str, str]] = CROSS_RULES,
    anchor: str = ANCHOR_LEG,
    source: str = DERIVED_SOURCE,
    transformed_at: Column | None = None,
) -> DataFrame:
    """Cross rows for every stored date with both legs but no cross row.

    Every combination of numerator and denominator rows on a date (duplicate
    loads multiply rows), both rates non-null and the divisor non-zero, on
    dates with no row of the cross pair from any source. Adding the result
    makes a rerun return nothing.
    """
    stamp = transformed_at if transformed_at is not None else F.localtimestamp()
    out = []
    for target, num, den in rules:
        n = typed.where(F.col("currency_pair") == num).select(
            "rate_date",
            F.col("rate").alias("_n"),
            F.col("prev_rate").alias("_pn"),
            F.col("ingested_at").alias("_n_ing"),
        )
        d = typed.where(F.col("currency_pair") == den).select(
            "rate_date",
            F.col("rate").alias("_d"),
            F.col("prev_rate").alias("_pd"),
            F.col("ingested_at").alias("_d_ing"),
        )
        present = typed.where(F.col("currency_pair") == target).select("rate_date")
        nn, dd, pn, pd = F.col("_n"), F.col("_d"), F.col("_pn"), F.col("_pd")
        base, quote = _cross_parts(target)
        ingested = F.col("_n_ing") if num == anchor else F.col("_d_ing")
        out.append(
            n.join(d, "rate_date")
            .where(nn.isNotNull() & _nonzero(dd))
            .join(present, "rate_date", "left_anti")
            .select(
                F.lit(target).alias("currency_pair"),
                F.lit(base).alias("base"),
                F.lit(quote).alias("quote"),
                ratio(nn, dd).alias("rate"),
                F.when(pn.isNotNull() & _nonzero(pd), ratio(pn, pd)).alias("prev_rate"),
                _cross_change(nn, dd, pn, pd).alias("pct_change"),
                "rate_date",
                F.lit(source).alias("source"),
                ingested.alias("ingested_at"),
                stamp.alias("transformed_at"),
            )
        )
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result
