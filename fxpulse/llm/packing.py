"""Pack token pieces into sequences of fixed length by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxpulse.llm.common import in_steps, releasing, stage
from fxpulse.llm.tokens import TextEncoder, text_encoder

END = np.zeros(1, "<u4").tobytes()
GROUP_ROWS = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = 2048, keep_words: bool = False) -> DataFrame:
    """Each text's ids with end id 0, cut into pieces of ``longest`` ids.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty, and so gives
    the end id alone). ``start`` counts the document's ids before the piece;
    ``ids`` are little-endian unsigned 32-bit integers.

    ``keep_words`` lets worker processes keep the words they know between tasks:
    faster, but their memory is missing for whatever runs next.
    """

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (text_encoder if keep_words else TextEncoder)(tokenizer)
        for batch in batches:
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            texts = [x or "" for x in texts]
            for a, b in in_steps(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[a:b], encoder.encode(texts[a:b])):
                    ids += END
                    for k, at in enumerate(range(0, len(ids), 4 * longest)):
                        part = ids[at : at + 4 * longest]
                        rows.append((doc_id, k, at // 4, len(part) // 4, part))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that finds the
    tightest fit in a logarithmic number of steps."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, number: int) -> None:
        self._bins[room].append(number)
        at = room + self._leaves
        while at and not self._any[at]:
            self._any[at] = True
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of a bin with the least room that
        is at least ``size``; None if there is none."""
        seen, at = self._any, size + self._leaves
        while not seen[at]:
            while at & 1:  # a right child: nothing larger beside it
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if seen[2 * at] else 2 * at + 1
        room = at - self._leaves
        number = self._bins[room].pop()
        if not self._bins[room]:
            seen[at] = False
            while at > 1 and not seen[at ^ 1]:
                at >>= 1
                seen[at] = False
        return room, number


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length; lengths are 1 to ``capacity``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, used = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room, number = free.take(size) or (capacity, used)
        used += number == used
        bins[i], offsets[i] = number, capacity - room
        if room > size:
            free.add(room - size, number)
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, groups: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    Rows are dealt by a hash of all their columns into ``groups`` and each is
    packed for itself, in one task's memory; that leaves at most about one
    sequence a group more than packing all in one task. By default the pieces
    are staged and counted to give groups of about 50,000 rows, which suits
    narrow rows. Other columns stay; repeated rows are packed each.
    """
    clash = {"sequence_id", "offset"} & set(pieces.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} are already there")
    if groups is None:
        pieces = stage(pieces)
        groups = -(-pieces.count() // GROUP_ROWS)
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=bins + (int(key[0]) << 32), offset=offsets)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(max(1, groups))))
    return dealt.groupBy("_group").applyInPandas(pack, T.StructType(pieces.schema.fields + added))
