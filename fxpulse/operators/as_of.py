"""As-of joins: the last event at or before an instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_at_or_before(
    asks: DataFrame, events: DataFrame, by: str, at: str, order: Sequence[str], values: Sequence[str], bucket_seconds: int = 3600
) -> DataFrame:
    """``asks`` with ``event``, a struct of ``order`` and ``values`` of the last
    event with the same ``by`` that is not after ``at`` (null if there is none).

    ``order`` names the columns that order events, the event's own time first.
    Time is cut into buckets. The answer lies in the instant's own bucket, which
    an equi-join finds, or is the last event of an earlier one, which a window
    over one row per bucket finds. So no range is joined, and events of a
    frequent ``by`` spread over its buckets. Repeated events never add rows.
    """

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(bucket_seconds * 1_000_000))

    found = events.select(F.col(by).alias("_ask_by"), bucket(F.col(order[0])).alias("_bucket"), F.struct(*order, *values).alias("_event"))
    instants = asks.select(F.col(by).alias("_ask_by"), bucket(F.col(at)).alias("_bucket"), F.col(at).alias("_ask_at")).dropna().distinct()
    same = (
        found.join(instants, ["_ask_by", "_bucket"])
        .where(F.col(f"_event.{order[0]}") <= F.col("_ask_at"))
        .groupBy("_ask_by", "_ask_at")
        .agg(F.max("_event").alias("_same"))
    )
    # An instant stands before the summary of its own bucket.
    before = Window.partitionBy("_ask_by").orderBy("_bucket", F.col("_ask_at").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    summary = found.groupBy("_ask_by", "_bucket").agg(F.max("_event").alias("_event"))
    earlier = (
        summary.unionByName(instants, allowMissingColumns=True)
        .withColumn("_earlier", F.last("_event", ignorenulls=True).over(before))
        .where("_ask_at IS NOT NULL")
        .select("_ask_by", "_ask_at", "_earlier")
    )
    answers = earlier.join(same, ["_ask_by", "_ask_at"], "left").select("_ask_by", "_ask_at", F.coalesce("_same", "_earlier").alias("event"))
    return asks.join(answers, (F.col(by) == F.col("_ask_by")) & (F.col(at) == F.col("_ask_at")), "left").drop("_ask_by", "_ask_at")
