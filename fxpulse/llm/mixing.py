"""Mix sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document floor(r) sure
copies. The rest of the target goes to documents in Pareto order: a document
with random odds u / (1 - u) and inclusion odds p / (1 - p) ranks by their
quotient, and places go to the lowest ranks until the source's words are used
up. The odds are the same for documents of usual length and fall with length
beyond that, so that a few very long ones don't fill a small source; their
level is set so that the expected words are those of the target. The sample thus has a fixed size in words, not
an expected one. A document longer than what is still open is passed over and
places go on in rank order, until no document left fits.

Everything is DataFrame functions. Ranks are cut by 4,096 rank bands of each
source, so no source, however large, is sorted in one task: only the band with
the first document that doesn't fit is ordered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.llm.common import small_side, stage

RANK_BANDS = 4096
#: Documents longer than this many times their source's mean have lower odds.
USUAL_LENGTH = 8


def source_targets(sizes: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share the total size by weight, but stop at ``max_repeats`` times
    the source's size; what is cut off is shared again by weight among the
    others. That ends where every target is min(cap, level * weight) for one
    common level, which follows from running sums in order of cap / weight.
    The table has one row per source, so one task orders it.
    """
    everything = Window.partitionBy()
    by_cap = Window.orderBy("_full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    return (
        sizes.withColumn("_cap", cap)
        .withColumn("_full_at", F.col("_cap") / F.col("weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(by_cap), F.lit(0.0)))
        .withColumn(
            "_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0))
        )
        # The first source that its share doesn't fill sets the level; the
        # shares worked out for those after it are lower.
        .withColumn("_share", F.col("_left") / F.col("_weights"))
        .withColumn("_level", F.max(F.when(F.col("_share") < F.col("_full_at"), F.col("_share"))).over(everything))
        .withColumn(
            "target", F.coalesce(F.least("_cap", F.col("_level") * F.col("weight")), F.col("_cap")).cast("double")
        )
        .drop("_cap", "_full_at", "_left", "_weights", "_share", "_level")
    )


def cycling_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weigh sources 1, 2, ... ``cycle``, 1, ... by name, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def _length_class(size: Column) -> Column:
    """Lengths of one class are at most twice each other."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def _weight(length_class: Column, mean: Column) -> Column:
    """How much a document's length lowers its odds, from 1 down."""
    return F.least(F.lit(1.0), USUAL_LENGTH * mean / F.pow(F.lit(2.0), length_class))


def inclusion_odds(classes: Column, mean: Column, places: Column) -> Column:
    """The odds of documents of usual length for which the expected words are
    ``places``. ``classes`` is an array of ``length_class`` and ``words``.
    The words rise with the odds, so their logarithm is halved in on."""

    def expected(odds: Column) -> Column:
        def add(total: Column, x: Column) -> Column:
            own = odds * _weight(x["length_class"], mean)
            return total + x["words"] * own / (1 + own)

        return F.aggregate(classes, F.lit(0.0), add)

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        enough = expected(F.exp(middle)) >= places
        return F.struct(F.when(enough, bounds["low"]).otherwise(middle).alias("low"), F.when(enough, middle).otherwise(bounds["high"]).alias("high"))

    start = F.struct(F.lit(-40.0).alias("low"), F.lit(40.0).alias("high"))
    return F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(50)), start, halve)["high"])


def _cuts(ranked: DataFrame, places: DataFrame) -> DataFrame:
    """Which documents get the places of their source: one row a source with
    ``_cut_source`` and ``_cuts``, an array of ``open`` and ``until``.

    A document has a place if, for any of them, its size is at most ``open``
    and its ``_key`` comes before ``until`` (null: all do). ``places`` has
    ``_source`` and ``_open``, the words to place. Each pass over the documents
    places those up to the first that doesn't fit. That one and all longer ones
    are out from then on, which about halves the open words a pass.
    """
    before = Window.partitionBy("_at").orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("_at").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    first = F.lit(None).cast(ranked.schema["_key"].dataType)
    todo = stage(places.select(F.col("_source").alias("_at"), "_open", first.alias("_from")))
    passes = []
    while True:
        fits = F.col("size").between(1, F.col("_open")) & F.coalesce(F.col("_key") > F.col("_from"), F.lit(True))
        left = ranked.join(small_side(todo), F.col("_source").eqNullSafe(F.col("_at"))).where(fits)
        bands = left.groupBy("_at", "_open", "_band").agg(F.sum("size").alias("_words"))
        bands = bands.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        full = F.when(F.col("_before") + F.col("_words") > F.col("_open"), F.struct("_band", "_before"))
        cut = stage(bands.groupBy("_at", "_open").agg(F.min(full).alias("_cut")))
        passes.append(cut.where("_cut IS NULL").select("_at", "_open", first.alias("_until")))
        cut = cut.where("_cut IS NOT NULL").select(F.col("_at").alias("_cut_at"), "_cut.*").withColumnRenamed("_band", "_cut_band")
        if cut.isEmpty():
            break
        here = F.col("_at").eqNullSafe(F.col("_cut_at")) & (F.col("_band") == F.col("_cut_band"))
        rest = F.col("_open") - F.col("_before") - F.sum("size").over(so_far)
        stops = left.join(small_side(cut), here).withColumn("_rest", rest).where("_rest < 0")
        stops = stops.groupBy("_at", "_open").agg(F.min(F.struct("_key", (F.col("_rest") + F.col("size")).alias("rest"))).alias("_stop"))
        stops = stage(stops)
        passes.append(stops.select("_at", "_open", F.col("_stop._key").alias("_until")))
        todo = stops.select("_at", F.col("_stop.rest").alias("_open"), F.col("_stop._key").alias("_from"))
    cuts = reduce(DataFrame.union, passes).groupBy(F.col("_at").alias("_cut_source"))
    return stage(cuts.agg(F.collect_list(F.struct(F.col("_open").alias("open"), F.col("_until").alias("until"))).alias("_cuts")))


def mix_sources(sized: DataFrame, weigh=cycling_weights, max_repeats: float = 3.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` has ``doc_id`` (a long), ``source`` (null is a source too) and ``size``;
    ``weigh`` adds ``weight`` (above 0) to the table of sources. Returns
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (its
    source's) and ``copies``. Ranks come from a hash of ``doc_id`` and
    ``seed``, so reruns agree; rows that share an id are ranked together.
    Documents of size 0 take up no place and go with those ranked around them.
    An empty table gives none.
    """
    sized = sized.select(F.col("doc_id").cast("long"), "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sized = stage(sized.withColumn("_row", F.monotonically_increasing_id()))
    lengths = sized.groupBy("source", _length_class(F.col("size")).alias("length_class")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("_n"))
    sums = lengths.groupBy(F.col("source").alias("_source")).agg(
        F.collect_list(F.struct("length_class", "words")).alias("_classes"), (F.sum("words") / F.sum("_n")).alias("_mean")
    )
    sources = (
        source_targets(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), max_repeats)
        .withColumn("_rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("_sure", F.floor("_rate"))
        .withColumn("_places", F.round(F.col("target") - F.col("_sure") * F.col("source_size")).cast("long"))
        .join(sums, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_odds", inclusion_odds(F.col("_classes"), F.col("_mean"), F.col("_places")))
        .drop("source", "_classes")
    )
    sources = stage(sources)
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    ranked = (
        sized.join(small_side(sources), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_rank", u / (1 - u) / (F.col("_odds") * _weight(_length_class(F.col("size")), F.col("_mean"))))
        .withColumn("_key", F.struct("_rank", "doc_id", "size", "_row"))
        # For documents of usual length these bands, which rise with the rank, are of equal size.
        .withColumn("_band", F.floor((1 - 1 / (1 + F.col("_rank") * F.col("_odds"))) * RANK_BANDS).cast("int"))
    )
    cuts = small_side(_cuts(ranked, sources.select("_source", F.col("_places").alias("_open"))))
    placed = F.exists("_cuts", lambda x: (F.col("size") <= x["open"]) & F.coalesce(F.col("_key") < x["until"], F.lit(True)))
    return ranked.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("_sure") + F.coalesce(placed, F.lit(False)).cast("long")).alias("copies")
    )
