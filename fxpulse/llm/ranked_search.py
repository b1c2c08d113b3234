"""The best documents for each of many search items, by dual-tree search.

Documents and items are points with one coordinate a term: how much the term
adds for a document of its length, and the term's weight times its occurrences
in the item. A score is their inner product. Both sides form trees whose nodes
hold the maxima of their members' coordinates, so the product of two nodes is a
bound for every pair below them. A pair of nodes whose bound lies below the
weakest k-th score among its items is left out with all that it holds, which
changes no result.

Each task keeps the best documents it has met for every item. Only terms of
items matter, so documents shrink to those before the search.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.llm.common import in_steps, stage

#: Terms of items that are searched together; more items take turns.
MOST_TERMS = 20_000
#: Numbers in one block of documents by terms.
BLOCK = 1 << 22
#: Members of a node on each level, from the top; the last level has single ones.
DOCUMENT_LEVELS = (64, 8, 1)
ITEM_LEVELS = (16, 4, 1)
#: Maps A-Z to lower case and all ASCII but letters and digits to spaces.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII,
    with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms and its counts of numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            for a, b in in_steps([x or "" for x in texts]):
                totals, found, owners = [], [], []
                for text in texts[a:b]:
                    terms = terms_of(text)
                    known = list(filter(None, map(numbers.get, terms)))
                    totals.append(len(terms))
                    owners.append(len(known))
                    found += known
                keys = np.repeat(np.arange(b - a), owners) * (len(numbers) + 1) + np.array(found, np.int64)
                keys, counts = np.unique(keys, return_counts=True)
                starts = np.searchsorted(keys, np.arange(b - a + 1) * (len(numbers) + 1)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32)))
                    for x in (keys % (len(numbers) + 1) - 1, counts)
                ]
                columns = [pa.array(ids[a:b], pa.int64()), pa.array(totals, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, POSTINGS)


def _maxima(points: np.ndarray, levels: tuple[int, ...]) -> list[np.ndarray]:
    """The nodes of a tree over ``points``, level by level from the top."""
    return [np.maximum.reduceat(points, np.arange(0, len(points), size), axis=0) if size > 1 else points for size in levels]


def _alike(points: np.ndarray) -> np.ndarray:
    """An order in which points with the same greatest coordinate stand together."""
    return np.lexsort([points.max(axis=1), points.argmax(axis=1)])


class _Search:
    """The best ``best`` documents so far for every item (a row of ``items``)."""

    def __init__(self, items: np.ndarray, best: int):
        self._order = _alike(items)
        self._items = _maxima(items[self._order], ITEM_LEVELS)
        self._best = best
        self._needed = np.ones(len(items), items.dtype)  # the k-th score, at least 1
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)  # scores, doc_ids

    def _pairs(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which items and documents may belong together, and their scores."""
        open_pairs, scores = None, None
        trees = zip(self._items, _maxima(documents, DOCUMENT_LEVELS), ITEM_LEVELS, DOCUMENT_LEVELS)
        above = (1, 1)
        for items, nodes, *sizes in trees:
            if open_pairs is None:
                open_pairs = np.ones((len(items), len(nodes)), bool)
            else:
                for axis in (0, 1):
                    open_pairs = np.repeat(open_pairs, above[axis] // sizes[axis], axis=axis)
                open_pairs = open_pairs[: len(items), : len(nodes)]
            above = sizes
            weakest = np.minimum.reduceat(self._needed[self._order], np.arange(0, len(self._needed), sizes[0]))
            rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
            bounds = items[rows] @ nodes[columns].T
            scores = np.zeros(open_pairs.shape, bounds.dtype)
            scores[np.ix_(rows, columns)] = bounds
            open_pairs &= scores >= weakest[:, None]
        return open_pairs, scores

    def add(self, doc_ids: np.ndarray, documents: np.ndarray) -> None:
        order = _alike(documents)
        open_pairs, scores = self._pairs(documents[order])
        for row in np.flatnonzero(open_pairs.any(axis=1)):
            item, new = self._order[row], np.flatnonzero(open_pairs[row])
            values = np.append(self.found[item][0], scores[row, new].astype(np.int64))
            ids = np.append(self.found[item][1], doc_ids[order[new]])
            best = np.lexsort([ids, -values])[: self._best]
            self.found[item] = values[best], ids[best]
            if len(best) == self._best:
                self._needed[item] = values[best[-1]]


def _rank(docs: DataFrame, items: list[tuple[object, Counter]], best: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id`` and ``score``: the best of
    every task."""
    numbers = {term: i + 1 for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    postings = stage(_postings(docs, numbers))
    sizes = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_docs, n_terms = sizes
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))]
    points = np.zeros((len(items), len(numbers)), np.int64)
    for row, (_, terms) in enumerate(items):
        for term, count in terms.items():
            points[row, numbers[term] - 1] = count * weights[numbers[term] - 1]
    # Doubles hold whole numbers below 2**53, and a term adds less than 10**6 times its weight.
    exact = np.float64 if points.sum(axis=1).max() * 1_000_000 < 1 << 53 else np.int64
    points = points.astype(exact)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = _Search(points, best), max(64, BLOCK // len(numbers))
        for batch in batches:
            for at in range(0, len(batch), size):
                ids, totals, terms, counts = batch.slice(at, size).columns
                length = 25 + np.array([75 * n * n_docs // max(n_terms, 1) for n in totals.to_pylist()])
                rows = np.repeat(np.arange(len(ids)), np.diff(terms.offsets))
                n = counts.flatten().to_numpy().astype(np.int64)
                documents = np.zeros((len(ids), len(numbers)), exact)
                documents[rows, terms.flatten().to_numpy()] = 1_000_000_000 * n // (1000 * n + 8 * length[rows])
                found.add(ids.to_numpy(), documents)
        item = np.repeat(np.arange(len(items), dtype=np.int32), [len(ids) for _, ids in found.found])
        scores, ids = (np.concatenate(x) for x in zip(*found.found))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return postings.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents with the highest scores above 0 for every item:
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` (a long) and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are left out. A score sums, over the item's terms
    with repeats, the term's weight (lower if many documents hold it) times its
    saturated count in the document (lower in long documents), in whole numbers;
    equal scores go by ``doc_id``. Null and empty texts have no terms. Repeated
    rows of items count once and different texts of one ``item_id`` are one
    item. Documents without a ``doc_id`` count in the statistics but can't be
    named. Items go in lots of at most ``MOST_TERMS`` terms (one item may have
    more), each of which passes over the documents once.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", F.col("text").cast("string")).distinct().groupBy("item_id")
    texts = texts.agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")).orderBy("item_id")
    id_type = items.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")

    def lots() -> Iterator[list[tuple[object, Counter]]]:
        lot, held = [], 0
        for row in texts.toLocalIterator():
            terms = Counter(terms_of(row["text"]))
            if lot and held + len(terms) > MOST_TERMS:
                yield lot
                lot, held = [], 0
            if terms:
                lot.append((row["item_id"], terms))
                held += len(terms)
        if lot:
            yield lot

    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for lot in lots():
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(lot)], f"item int, item_id {id_type}")
        found = _rank(docs, lot, best).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
        ranked = ranked.union(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked
