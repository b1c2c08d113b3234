"""Groups of near copies among sets, whatever the size of a group.

Comparing all members of a large group of copies with each other would take
the square of its size. Equal sets are therefore reduced to one item first.
Items are then dealt by band key, once, and those whose sketches rule out a near
copy under a key drop out of it: most items share keys by chance. Then every item is compared with the first one that shares a band key, which
joins nearly all of a group at once. Items that share a key and are still apart
are compared in blocks inside tasks, which return one link for two groups that
belong together, not pairs.

Of those, only items that can be near copies at all meet: distances
(1 - similarity) obey the triangle inequality, so a near copy of the first item
and one far from it are no near copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxpulse.llm.common import TEXT_MB, in_steps, releasing, small_side, stage, stage_large
from fxpulse.llm.components import connected_components

#: Items on each side of one block of comparisons.
BLOCK = 2048
BLOCK_KEYS = ["key", "zone", "x", "y"]
#: Members of a block up to which its pairs are compared one by one.
PAIRED = 8
#: Items with one key that are all held against each other by their sketches.
FEW = 100
#: An estimate by sketches is off by 0.08 on average near the usual limits, so
#: only pairs further below are passed over.
SKETCH_SLACK = 0.32
#: Rows of small blocks that are handed to Python together, on average.
LOT = 200


def _with_partners(keys: np.ndarray, sketches: np.ndarray, least: float) -> np.ndarray:
    """For each row whether another one with its key may be ``least`` similar.
    ``keys`` is sorted. All rows of keys with more than ``FEW`` count."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sizes = np.diff(np.append(starts, len(keys)))
    found = np.repeat(sizes > FEW, sizes)
    after = np.repeat(starts + sizes, sizes)
    i = np.flatnonzero(~found)
    # Half of the unequal minima agree in one bit by chance.
    most = 64 * (1 - least) / 2
    for distance in range(1, FEW):
        i = i[i + distance < after[i]]
        if not len(i):
            break
        close = i[np.bitwise_count(sketches[i] ^ sketches[i + distance]) <= most]
        found[close] = found[close + distance] = True
    return found


def _possible_members(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """``key``, ``item`` and the key's ``first`` item for all items that may
    have a near copy under that key. The rows come sorted by key."""

    def members(rows: np.ndarray) -> pa.RecordBatch:
        keys, items, _ = rows = rows[:, _with_partners(rows[0], rows[2].view(np.uint64), least)]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        firsts = np.minimum.reduceat(items, starts) if len(starts) else items
        firsts = np.repeat(firsts, np.diff(np.append(starts, len(keys))))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, items, firsts)], ["key", "item", "first"])

    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(np.stack([column.to_numpy() for column in batch.columns]))
        # The last key may go on in the next batch.
        if held[0][0, 0] != held[-1][0, -1]:
            rows = np.concatenate(held, axis=1)
            end = np.searchsorted(rows[0], rows[0, -1])
            yield members(rows[:, :end])
            held = [rows[:, end:]]
    if held:
        yield members(np.concatenate(held, axis=1))


def _near(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share ``percent`` of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def _link_groups(sets: list[np.ndarray], groups: np.ndarray, own: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """One link for any two groups of a block with members that are near copies."""
    diagonal = own.min() == own.max()
    found = []
    if len(sets) <= PAIRED:
        groups = groups.copy()
        for i, j in combinations(range(len(sets)), 2):
            if groups[i] != groups[j] and (diagonal or own[i] != own[j]) and _near(sets[i], sets[j], percent):
                found.append((i, j))
                groups[groups == groups[j]] = groups[i]
        return found
    sizes = np.array([len(x) for x in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    groups = np.unique(groups, return_inverse=True)[1]
    marked = np.zeros(flat.max() + 1, bool)
    # The largest group's members are met by all others.
    for i in np.flatnonzero(groups != np.bincount(groups).argmax()):
        others = (groups != groups[i]) & (diagonal | (own != own[i]))
        if not others.any():
            continue
        mine = flat[starts[i] : starts[i] + sizes[i]]
        marked[mine] = True
        shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[mine] = False
        near = np.flatnonzero(others & (100 * shared >= percent * (sizes + sizes[i] - shared)))
        for j in near[np.unique(groups[near], return_index=True)[1]]:
            found.append((i, j))
            groups[groups == groups[j]] = groups[i]
    return found


def _link_blocks(table: pa.Table, shingles: Callable[[list[str]], list[np.ndarray]], percent: int) -> pa.Table:
    """The links of all blocks in ``table``."""
    at = np.stack([table.column(x).to_numpy() for x in BLOCK_KEYS])
    order = np.lexsort(at)
    changes = np.flatnonzero((np.diff(at[:, order]) != 0).any(axis=0)) + 1
    groups, own = table.column("group").to_numpy(), table.column("own").to_numpy()
    # Members of one group have nothing to find.
    blocks = [rows for rows in np.split(order, changes) if (groups[rows] != groups[rows[0]]).any()]
    found = []
    # Small blocks get their sets together, large ones each for itself.
    for lot in [blocks] if blocks and len(order) <= BLOCK else [[x] for x in blocks]:
        sets = iter(shingles(table.column("text").take(pa.array(np.concatenate(lot))).to_pylist()))
        for rows in lot:
            links = _link_groups(list(islice(sets, len(rows))), groups[rows], own[rows], percent)
            found += [(rows[i], rows[j]) for i, j in links]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    items = table.column("item")
    return pa.table({"a": items.take(pa.array(a)), "b": items.take(pa.array(b))})


def group_near_copies(
    items: DataFrame,
    texts: Callable[[DataFrame], DataFrame],
    shingles: Callable[[list[str]], list[np.ndarray]],
    percent: int,
    screen: Callable[[DataFrame, float], DataFrame] = lambda pairs, least: pairs,
    sift: Callable[[DataFrame], DataFrame] = lambda dealt: dealt,
) -> DataFrame:
    """``item`` and ``component`` (the least item of its group) for all items.

    ``items`` is a staged table of ``item`` (a long), ``content`` (equal for
    equal sets), ``bands`` (array of keys) and ``sketch`` (``lowest_bits`` of
    the set's minima). Near copies share at least ``percent`` of the union of their sets.
    ``texts`` gets a staged table of the column ``wanted`` and returns those
    ``item``s with their ``text``; texts travel, as they are much smaller than
    their sets. ``shingles`` makes the sets of texts: distinct, sorted 64-bit numbers.
    ``screen`` may drop pairs ``a``, ``b`` that are surely less similar than
    the number it gets. ``sift`` may drop members of blocks (rows with
    ``BLOCK_KEYS``, ``item`` and ``group``) that surely have no near copy in
    another group of their block.
    """
    copied = (
        items.groupBy(F.col("content").alias("_content"))
        .agg(F.min("item").alias("_first"), F.max("item").alias("_last"))
        .where("_first <> _last")
        .drop("_last")
    )
    copied = small_side(stage(copied))
    own = items.join(copied, F.col("content") == F.col("_content"), "left").withColumn(
        "first", F.coalesce("_first", "item")
    )
    keys = own.where("item = first").select(F.explode("bands").alias("key"), "item", "sketch")
    least = percent / 100 - SKETCH_SLACK
    members = keys.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _possible_members(batches, least), "key long, item long, first long"
    )
    members = stage_large(members)
    pair_type = T.StructType([T.StructField(x, members.schema["item"].dataType) for x in ("a", "b")])

    @releasing
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near: list[bool] = []
            xs, ys = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for a, b in in_steps(xs):
                near += [_near(x, y, percent) for x, y in zip(shingles(xs[a:b]), shingles(ys[a:b]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near, pa.bool_())], ["a", "b", "near"])

    # A near copy of the first item and one less similar to it than ``far`` can't be near copies.
    far = max(0.0, percent / 50 - 1)
    stars = members.where("item <> first").select(F.col("first").alias("a"), F.col("item").alias("b")).distinct()
    stars = stage(screen(stage(stars), far))
    wanted = stars.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    sets = stage(texts(stage(wanted)))
    full = stars.join(sets.toDF("a", "_x"), "a").join(sets.toDF("b", "_y"), "b").select("a", "b", "_x", "_y")
    compared = full.mapInArrow(compare, T.StructType(pair_type.fields + [T.StructField("near", T.BooleanType())]))
    known = stage(compared, TEXT_MB)
    links = known.where("near").select("a", "b")
    groups = stage(connected_components(links).withColumnRenamed("item", "_item"))

    same_star = (F.col("first") == F.col("a")) & (F.col("item") == F.col("b"))
    zones = (
        F.when((F.col("item") == F.col("first")) | F.col("near"), F.array(F.lit(0)))
        .when(F.col("near").isNull(), F.array(F.lit(1)))
        .otherwise(F.array(F.lit(0), F.lit(1)))
    )
    placed = (
        members.join(small_side(known), same_star, "left")
        .join(small_side(groups), F.col("item") == F.col("_item"), "left")
        .select("key", F.explode(zones).alias("zone"), "item", F.xxhash64(F.coalesce("component", "item")).alias("group"))
    )
    mixed = placed.groupBy("key", "zone").agg(
        F.min("group").alias("_x"), F.max("group").alias("_y"), F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("item")).alias("_all")
    )
    # Close relatives share several keys; the same items need to meet only once.
    once = mixed.where("_x <> _y").groupBy("_n", "_all").agg(F.min(F.struct("key", "zone")).alias("_at"))
    mixed = once.select("_at.*", F.ceil(F.col("_n") / BLOCK).cast("int").alias("blocks"))
    mixed = small_side(stage(mixed))
    dealt = (
        placed.join(mixed, ["key", "zone"])
        .withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "zone", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "item", "group")
    )
    # Most blocks hold a few items: many go into one call.
    dealt = stage(sift(stage_large(dealt)))
    sets = texts(stage(dealt.select(F.col("item").alias("wanted")).distinct()))
    lot = F.pmod(F.xxhash64(*BLOCK_KEYS), F.lit(1 + dealt.count() // LOT))
    more = (
        dealt.join(sets, "item")
        .groupBy(lot.alias("lot"))
        .applyInArrow(lambda table: _link_blocks(table, shingles, percent), pair_type)
    )
    more = stage(more)
    if not more.isEmpty():
        groups = stage(connected_components(links.union(more)).withColumnRenamed("item", "_item"))
    return own.join(small_side(groups), F.col("first") == F.col("_item"), "left").select(
        "item", F.coalesce("component", "first").alias("component")
    )
