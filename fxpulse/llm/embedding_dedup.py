"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector is matched with a codebook of its own; the pair of
nearest codewords is the vector's cell in a grid. A vector is compared with
what lies in the cells nearest to it, in order of the sum of both halves'
distances. How many cells that takes for the wanted recall is measured on the
sample that the codebooks are fitted on, with partners placed exactly at the
threshold, which are the hardest to find. The more vectors the largest label
has, the finer the grid, so that its cells stay about as full.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpulse.llm.common import small_side, stage
from fxpulse.llm.components import connected_components

#: Vectors that the codebooks are fitted on at most.
SAMPLE = 10_000
#: Least and most codewords of each half; their square is the number of cells.
CODEWORDS = 12, 128
#: Vectors of the largest label that a cell should hold on average.
CELL = 256
#: Vectors on each side of one block of comparisons.
BLOCK = 4096


class MultiIndex(NamedTuple):
    """Two codebooks and the number of cells to visit."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int

    def cells(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each unit vector, its own first.

        The cell of the i-th and j-th nearest codewords can be among the first
        n only if i * j <= n, so the traversal looks at those alone.
        """
        half, n = vectors.shape[1] // 2, len(self.books[0])
        far = [((v[:, None] - book) ** 2).sum(axis=2) for v, book in zip((vectors[:, :half], vectors[:, half:]), self.books)]
        order = [np.argsort(x, axis=1) for x in far]
        i, j = np.array([(i, j) for i in range(n) for j in range(n) if (i + 1) * (j + 1) <= visits]).T
        near = [np.take_along_axis(x, o, axis=1) for x, o in zip(far, order)]
        first = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(order[0], i[first], axis=1) * n + np.take_along_axis(order[1], j[first], axis=1)


def codewords_for(vectors: int) -> int:
    """Codewords of each half for a label of ``vectors`` vectors."""
    return min(max(isqrt(vectors // CELL), CODEWORDS[0]), CODEWORDS[1])


def _codebook(points: np.ndarray, codewords: int, rng: np.random.Generator) -> np.ndarray:
    book = points[rng.choice(len(points), codewords, replace=len(points) < codewords)]
    for _ in range(10):
        nearest = (((book**2).sum(axis=1)) - 2 * points @ book.T).argmin(axis=1)
        book = np.array([points[nearest == k].mean(axis=0) if (nearest == k).any() else book[k] for k in range(len(book))])
    return book


def fit_index(sample: np.ndarray, threshold: float, codewords: int = CODEWORDS[0], recall: float = 0.999) -> MultiIndex:
    """Fit codebooks on unit vectors and find the visits that reach ``recall``
    for pairs with a cosine of ``threshold``, visiting from either side."""
    rng = np.random.default_rng(4)
    half = sample.shape[1] // 2
    index = MultiIndex((_codebook(sample[:, :half], codewords, rng), _codebook(sample[:, half:], codewords, rng)), 1)
    x = sample[:2000]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    y = threshold * x + np.sqrt(1 - threshold**2) * aside
    needed = []
    for i in range(0, len(x), 200):  # all cells of a few vectors at once
        of_x, of_y = (index.cells(v[i : i + 200], codewords**2) for v in (x, y))
        needed.append(np.minimum((of_x == of_y[:, :1]).argmax(axis=1), (of_y == of_x[:, :1]).argmax(axis=1)) + 1)
    return index._replace(visits=int(np.ceil(np.quantile(np.concatenate(needed), recall))))


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _link_block(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the visitors and the residents of one block.

    A link is seen again from the other side if the resident visits the
    visitor's own cell; then it counts here for the visitor only.
    """
    visitor = table.column("visitor").to_numpy(zero_copy_only=False)
    items, sizes = (table.column(x).to_numpy() for x in ("item", "size"))
    homes = table.column("home").to_numpy()
    xs, ys = np.flatnonzero(visitor), np.flatnonzero(~visitor)
    if not len(xs) or not len(ys):
        return pa.table({"item": items[:0], "links": items[:0], "root": items[:0]})
    vectors = _unit(table.column("vector"))
    links = vectors[xs] @ vectors[ys].T >= threshold
    links &= items[xs][:, None] != items[ys]
    # Which of the visitors' own cells each resident visits.
    own, of_visitor = np.unique(homes[xs], return_inverse=True)
    cells = table.column("cells").combine_chunks()
    cells = cells.flatten().to_numpy().reshape(len(cells), -1)[ys]
    at = np.minimum(np.searchsorted(own, cells), len(own) - 1)
    resident, visit = np.nonzero(own[at] == cells)
    visits = np.zeros((len(ys), len(own)), bool)
    visits[resident, at[resident, visit]] = True
    once = links & ~visits[:, of_visitor].T
    counts = np.concatenate([links @ sizes[ys], sizes[xs] @ once])
    # Everything that hangs together gets its least item.
    ids = np.concatenate([xs, ys])
    least_x, least_y = items[xs].copy(), items[ys].copy()
    some_x, some_y = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    linked, top = links[np.ix_(some_x, some_y)], np.iinfo(np.int64).max
    changed = len(some_x) > 0
    while changed:
        new_x = np.minimum(least_x[some_x], np.where(linked, least_y[some_y], top).min(axis=1))
        new_y = np.minimum(least_y[some_y], np.where(linked, new_x[:, None], top).min(axis=0))
        changed = (new_x != least_x[some_x]).any() or (new_y != least_y[some_y]).any()
        least_x[some_x], least_y[some_y] = new_x, new_y
    roots = np.concatenate([least_x, least_y])
    found = pa.table({"item": items[ids], "links": counts.astype(np.int64), "root": roots})
    return found.filter(pa.array((counts > 0) | (roots != items[ids])))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id`` (a long), ``embedding`` (an array of numbers, all
    of one length) and ``label``. Returns one row a vector: ``vec_id``,
    ``n_links`` (other vectors linked directly, equal ones included),
    ``component_id`` (the least vec_id reachable by links, itself included) and
    ``kept`` (whether it is that one). Vectors with a null label, or that are
    null, zero or hold a null or non-finite number, are linked with nothing.

    Equal vectors are compared once. Crowded cells are split into blocks of
    bounded size, whose tasks return counts and groups, not pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    sound = F.col("label").isNotNull() & (norm > 0) & (norm < float("inf")) & F.col("vec_id").isNotNull()
    usable = rows.where(F.coalesce(sound, F.lit(False)) & ~F.isnan(norm))
    # Minus zero equals zero, but has other bits.
    usable = usable.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    content = F.sha2(F.to_binary(F.array_join(F.transform("vector", lambda x: x.cast("string")), ","), F.lit("utf-8")), 256)
    keyed = stage(usable.select("vec_id", "label", content.alias("content"), "vector"))
    unique = stage(
        keyed.groupBy("label", "content").agg(
            F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("size"), F.any_value("vector").alias("vector")
        )
    )
    sample = unique.orderBy(F.xxhash64("item"), "item").limit(SAMPLE).select("vector").toArrow()
    nothing = vectors.sparkSession.createDataFrame([], "item long, links long, root long")
    found = nothing
    if len(sample):
        largest = unique.groupBy("label").count().agg(F.max("count")).first()[0]
        found = _links(unique, fit_index(_unit(sample.column(0)), threshold, codewords_for(largest)), threshold)
    found = stage(found)
    counts = found.groupBy("item").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("root").alias("a"), F.col("item").alias("b")))
    per_item = unique.join(small_side(stage(counts)), "item", "left").join(small_side(stage(groups)), "item", "left")
    per_item = per_item.select(
        F.col("label").alias("_label"),
        F.col("content").alias("_content"),
        (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("content") == F.col("_content"))
    linked = keyed.select("vec_id", "label", "content").join(stage(per_item), same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False)) | F.coalesce(F.isnan(norm), F.lit(False)))
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(unique: DataFrame, index: MultiIndex, threshold: float) -> DataFrame:
    """Links of every item: how many, and an item of the same group."""

    def place(batches):
        for batch in batches:
            at = [index.cells(_unit(batch.column("vector").slice(i, 1000)), index.visits) for i in range(0, len(batch), 1000)]
            if at:
                cells = np.concatenate(at)
                lists = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * index.visits, cells.ravel())
                columns = [*batch.columns, lists, pa.array(cells[:, 0])]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cells", "home"])

    placed = unique.select("item", "size", "label", "vector")
    label = unique.schema["label"].dataType.simpleString()
    schema = f"item long, size long, label {label}, vector array<double>, cells array<long>, home long"
    placed = stage(placed.mapInArrow(place, schema))
    visits = placed.select("item", "label", F.explode("cells").alias("cell"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("long")
    split = visits.groupBy("label", "cell").agg(blocks(F.count(F.lit(1))).alias("xs"))
    split = split.join(placed.groupBy("label", F.col("home").alias("cell")).agg(blocks(F.count(F.lit(1))).alias("ys")), ["label", "cell"])
    split = small_side(stage(split))
    own = lambda n: F.pmod(F.xxhash64("item"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    carried = ["label", "cell", "item", "size", "vector", "cells", "home"]
    x = placed.withColumn("cell", F.explode("cells")).join(split, ["label", "cell"])
    x = x.select(*carried, own("xs").alias("x"), every("ys").alias("y"), F.lit(True).alias("visitor"))
    y = placed.withColumn("cell", F.col("home")).join(split, ["label", "cell"])
    y = y.select(*carried, every("xs").alias("x"), own("ys").alias("y"), F.lit(False).alias("visitor"))
    grouped = x.unionByName(y).groupBy("label", "cell", "x", "y")
    return grouped.applyInArrow(lambda table: _link_block(table, threshold), "item long, links long, root long")
