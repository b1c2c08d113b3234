"""Decimal arithmetic with half-up rounding and checked ranges.

Rates and prices are decimals end to end, so ratios, means and percentage
changes are exact up to the final half-up rounding. A value that does not fit
its column becomes null rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxpulse.schemas import CHANGE, PRICE


def decimal_from_text(text: Column, dtype: T.DecimalType = PRICE) -> Column:
    """Trimmed numeric text as a decimal rounded half up to the type's scale.

    Null, empty text, NaN in any case, other non-numeric text and values that
    do not fit become null.
    """
    return F.trim(text).try_cast(dtype)


#: A decimal number, with or without exponent.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_number_text(text: Column) -> Column:
    """True for the text of a finite decimal number of any size."""
    return F.coalesce(text.rlike(NUMBER), F.lit(False))


def is_positive_text(text: Column) -> Column:
    """True when the number that ``text`` holds is above 0, however small."""
    return text.rlike(r"^\+?[0.]*[1-9]")


def is_nan_text(text: Column) -> Column:
    """True when the text, trimmed, is 'nan' in any case."""
    return F.coalesce(F.lower(F.trim(text)) == F.lit("nan"), F.lit(False))


def nan_text_to_null(text: Column) -> Column:
    return F.when(~is_nan_text(text), text)


def fit(value: Column, dtype: T.DecimalType) -> Column:
    """Round half up to the type's scale; null when the value does not fit."""
    return F.round(value, dtype.scale).try_cast(dtype)


def ratio(numerator: Column, denominator: Column, dtype: T.DecimalType = PRICE) -> Column:
    """numerator / denominator rounded half up; null for a null or zero divisor."""
    return fit(F.try_divide(numerator, denominator), dtype)


def pct_change(value: Column, previous: Column) -> Column:
    """(value - previous) / previous * 100 to 4 places; null when previous is
    null or zero, or the change does not fit decimal(10,4)."""
    return fit(F.try_divide((value - previous) * F.lit(100), previous), CHANGE)


def positive_or_null(value: Column) -> Column:
    return F.when(value > 0, value)


def mean_abs(value: Column) -> Column:
    """Aggregate: mean absolute value over non-null, finite values; 0.0 if none."""
    v = value.cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.coalesce(F.avg(F.when(finite, F.abs(v))), F.lit(0.0))


def coerce_numeric(df: DataFrame, columns: Sequence[str], fill: float | None = None) -> DataFrame:
    """Make the named columns double; unusable values and NaN become null (or
    ``fill``). Columns the frame does not have are ignored."""
    present = [c for c in columns if c in df.columns]
    casts = {}
    for c in present:
        value = F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double"))
        casts[c] = value if fill is None else F.coalesce(value, F.lit(float(fill)))
    return df.withColumns(casts) if casts else df
