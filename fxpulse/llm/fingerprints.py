"""Fingerprints of texts from prefix polynomial hashes.

A text's prefix array holds, for every place, the polynomial hash of all
characters before it. Two of its numbers give the hash of the span between
them, so any two spans, also of different texts, are compared at once, and the
longest stretch that two texts share from given places is found by binary
search. A fingerprint is a text's whole hash and the least hashes among all its
short spans, which near copies have mostly in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.session import new_work_dir

#: Two polynomials modulo this prime make one hash of 62 bits.
PRIME = (1 << 31) - 1
BASES = (1_204_871_359, 736_218_043)
#: Characters in a short span, fewer in texts under four times this length.
SPAN = 12
#: Span hashes in a fingerprint.
KEPT = 48
COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, edited_from long"
)


def _reduced(values: np.ndarray) -> np.ndarray:
    """``values`` (below 2**63) modulo ``PRIME``, by shifts instead of division."""
    for _ in range(2):
        high = values >> np.uint64(31)
        values = values & np.uint64(PRIME)
        values += high
    values[values >= PRIME] -= np.uint64(PRIME)
    return values


class _Powers:
    """Powers of a base modulo ``PRIME``, worked out as far as needed."""

    def __init__(self, base: int):
        self._base, self._known = base, np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        while len(self._known) < count:
            next_power = np.uint64(pow(self._base, len(self._known), PRIME))
            self._known = np.concatenate([self._known, _reduced(self._known * next_power)])
        return self._known[:count]


_POWERS = [(_Powers(base), _Powers(pow(base, -1, PRIME))) for base in BASES]


class PrefixHashes:
    """The prefix arrays of one text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self._sums = []
        for powers, _ in _POWERS:
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(_reduced(codes * powers.upto(len(codes))), out=sums[1:])
            self._sums.append(_reduced(sums))

    def __len__(self) -> int:
        return len(self._sums[0]) - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans from ``starts`` to ``ends`` (exclusive); equal
        spans have equal ones wherever they stand."""
        parts = []
        for sums, (_, inverses) in zip(self._sums, _POWERS):
            # Below 2**32 times below 2**31: the product needs no reduced difference.
            between = sums[ends] + np.uint64(PRIME) - sums[starts]
            parts.append(_reduced(between * inverses.upto(len(sums))[starts]))
        return parts[0] << np.uint64(31) | parts[1]

    def span(self, start: int, end: int) -> int:
        """The hash of one span, as ``spans`` gives it."""
        a, b = (
            (int(sums[end]) - int(sums[start])) * int(inverses.upto(len(sums))[start]) % PRIME
            for sums, (_, inverses) in zip(self._sums, _POWERS)
        )
        return a << 31 | b

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` characters from the two places on are the same."""
        return self.span(start, start + length) == other.span(other_start, other_start + length)

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters both texts share from the two places on."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start + low, other, other_start + low, middle - low):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """The whole text's hash, then its least span hashes in order, in hexadecimal."""
        n = len(self)
        if not n:
            return "0" * 16
        width = max(1, min(SPAN, n // 4))
        starts = np.arange(n - width + 1)
        # The high half of the product depends on all bits of a span's hash.
        mixed = (self.spans(starts, starts + width) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        if len(mixed) > 8 * KEPT:  # copies may fill the first places, so look further than those
            least = np.unique(np.partition(mixed, 8 * KEPT)[: 8 * KEPT])
            mixed = least if len(least) >= KEPT else mixed
        return f"{self.span(0, n):016x}" + "".join(f"{x:08x}" for x in np.unique(mixed)[:KEPT].tolist())


def likeness(a: str, b: str) -> float:
    """How much of two texts is the same, from 0 to 1, by their fingerprints:
    the estimated number of spans that stand in both, twice, over the number in
    either. It is off by 0.06 on average; equal texts have 1."""
    if a == b:
        return 1.0
    x, y = ({text[i : i + 8] for i in range(16, len(text), 8)} for text in (a, b))
    first = sorted(x | y)[: max(len(x), len(y))]
    both = sum(h in x and h in y for h in first)
    return 2 * both / (len(first) + both) if first else 0.0


class _Document:
    def __init__(self, doc_id: int | None, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.hashes = PrefixHashes(self.text)
        self.fingerprint = self.hashes.fingerprint()

    def compared(self, following: _Document) -> tuple:
        """The values of ``COMPARED``."""
        replaced = len(self.text) // 4
        edited = self.text[: len(self.text) - replaced] + following.text[:replaced]
        hashes = PrefixHashes(edited)
        fingerprint = hashes.fingerprint()
        return (
            self.doc_id,
            len(self.text),
            hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            self.fingerprint,
            fingerprint,
            likeness(self.fingerprint, fingerprint),
            likeness(self.fingerprint, following.fingerprint),
            self.hashes.common_extension(0, hashes, 0),
        )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint against those of an edited text and of the
    next document by ``doc_id`` (after the last one: the first).

    The edited text has its last quarter replaced by as many characters from
    the start of the next document. Returns the columns of ``COMPARED``;
    ``edited_from`` is the place from which the edited text differs, found by
    binary search. ``docs`` has ``doc_id`` (a long) and ``text``; other columns
    are left out. Null texts count as empty. Rows without a ``doc_id`` come
    first, and rows that share one follow each other by text. A single row is
    its own next one; an empty table gives none.

    Documents are dealt out by ranges of ``doc_id``, so the next one is nearly
    always in the same task. A task can't see what follows its last document:
    it hands its first and last texts on, two a task, and these meet afterwards.
    """
    fields = [x.split()[0] for x in COMPARED.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int64()]

    def batch_of(rows: list[tuple], more: dict[str, pa.Array]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(fields)
        arrays = [pa.array(x, t) for x, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays([*arrays, *more.values()], [*fields, *more])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                document = _Document(doc_id, text)
                if last:
                    rows.append(last.compared(document))
                first, last = first or document, document
            none = pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.string())
            yield batch_of(rows, {"part": none[0], "first": none[1], "last": none[1]})
        if last:
            part = pa.array([TaskContext.get().partitionId()], pa.int32())
            ends = {"part": part, "first": pa.array([first.text]), "last": pa.array([last.text])}
            yield batch_of([(last.doc_id, *[None] * (len(fields) - 1))], ends)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield batch_of([_Document(doc_id, last).compared(_Document(None, following)) for doc_id, last, following in rows], {})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    path = new_work_dir(docs.sparkSession, "fingerprints")
    ordered.mapInArrow(neighbours, f"{COMPARED}, part int, first string, last string").write.option("compression", "zstd").parquet(path)
    found = docs.sparkSession.read.parquet(path)
    parts = found.where("part IS NOT NULL")
    # One row a task, without its texts.
    by_part = Window.orderBy("part")
    following = parts.select("part", F.lead("part").over(by_part).alias("_next"), F.min("part").over(Window.partitionBy()).alias("_least"))
    following = following.select("part", F.coalesce("_next", "_least").alias("_next"))
    firsts = parts.select(F.col("part").alias("_next"), F.col("first").alias("following"))
    met = parts.select("part", "doc_id", "last").join(following, "part").join(firsts, "_next")
    return found.where("part IS NULL").select(*fields).unionByName(met.select("doc_id", "last", "following").mapInArrow(ends, COMPARED))
