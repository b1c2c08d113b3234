"""Connected components by distributed union-find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpulse.llm.common import small_side, stage


def connected_components(links: DataFrame) -> DataFrame:
    """``item`` and ``component`` (the least item it is linked to, directly or
    through others, itself included) for every item in the pairs ``a``, ``b``.

    Each round joins every item to its first neighbour in some order, then
    replaces items by what they were joined to, until no link is left between
    different ones. The first rounds take the items' own order, which resolves
    stars around a least item at once; later ones a new random order each,
    under which a round removes a constant share of the items whatever the
    shape, so the number of rounds is logarithmic. Neighbours are reduced by
    aggregates, never listed, so an item may have any number of links.
    """
    links = stage(links.where("a <> b").select("a", "b").distinct())
    members: DataFrame | None = None
    turn = 0
    while not links.isEmpty():

        def rank(item: str | Column) -> Column:
            return F.struct(F.xxhash64(item, F.lit(turn)) if turn > 1 else F.lit(0), item)

        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy(F.col("a").alias("_from")).agg(F.min(rank(F.col("b").alias("to"))).alias("_first"))
        joined = stage(
            joined.select("_from", F.least(F.col("_first"), rank(F.col("_from").alias("to")))["to"].alias("_to"))
        )
        side = small_side(joined)
        if members is None:
            members = joined.select(F.col("_from").alias("item"), F.col("_to").alias("component"))
        else:
            moved = members.join(side, F.col("component") == F.col("_from"), "left")
            members = stage(moved.select("item", F.coalesce("_to", "component").alias("component")))
        for end in ("a", "b"):
            other = "b" if end == "a" else "a"
            links = links.join(side, F.col(end) == F.col("_from")).select(F.col("_to").alias(end), other)
        links = stage(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        turn += 1
    if members is None:
        return links.select(F.col("a").alias("item"), F.col("b").alias("component"))
    least = stage(members.groupBy(F.col("component").alias("_root")).agg(F.min("item").alias("_least")))
    return members.join(small_side(least), F.col("component") == F.col("_root")).select(
        "item", F.col("_least").alias("component")
    )
