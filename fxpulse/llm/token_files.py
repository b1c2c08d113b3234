"""Token files with directly addressable codes.

A segment holds the ids of many documents. Ids are split into chunks of 8
bits, lowest first. Level 0 has the first chunk of every id, level 1 the second
chunk of those ids that need one, and so on. Each level has a bitmap that says
which ids go on, and a directory with the number of set bits before each block
of 512. The place of an id's next chunk is the rank of its bit, so any id is
read from a few bytes, without decoding its neighbours.

Segments are rows of a Parquet table, written and committed by Spark, so the
files may be in any store that Spark reaches.

Binary layout, all little-endian: uint32 number of levels; for each level
uint32 number of chunks n, n bytes of chunks, ceil(n / 8) bytes of bitmap (low
bits first), ceil(n / 512) uint32 of directory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxpulse.llm.common import in_steps, small_side, stage
from fxpulse.llm.tokens import text_encoder

BLOCK = 512
SEGMENT_IDS = 1_000_000
SEGMENTS = "part int, segment int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, codes binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        ones = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32) if len(more) else np.zeros(0, "<u4")
        directory = (np.cumsum(ones) - ones).astype("<u4")
        bitmap = np.packbits(more, bitorder="little")
        levels.append(
            np.uint32(len(rest)).tobytes() + rest.astype(np.uint8).tobytes() + bitmap.tobytes() + directory.tobytes()
        )
        if not more.any():
            return np.uint32(len(levels)).tobytes() + b"".join(levels)
        rest = rest[more] >> 8


class Codes:
    """Read access to coded ids."""

    def __init__(self, data: bytes):
        self._levels, at = [], 4
        for _ in range(int(np.frombuffer(data, "<u4", 1)[0])):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            bits, directory = at + 4 + n, at + 4 + n + -(-n // 8)
            blocks = -(-n // BLOCK)
            self._levels.append(
                (
                    np.frombuffer(data, np.uint8, n, at + 4),
                    np.frombuffer(data, np.uint8, -(-n // 8), bits),
                    np.frombuffer(data, "<u4", blocks, directory),
                )
            )
            at = directory + 4 * blocks

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, by rank from level to level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, directory) in enumerate(self._levels):
            value |= int(chunks[i]) << (8 * level)
            if not bits[i // 8] >> (i % 8) & 1:
                break
            first = i // BLOCK * (BLOCK // 8)
            whole = int(np.bitwise_count(bits[first : i // 8]).sum())
            i = int(directory[i // BLOCK]) + whole + (int(bits[i // 8]) & ((1 << i % 8) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level from the last."""
        above = np.zeros(0, "<u4")
        for chunks, bits, _ in reversed(self._levels):
            ids = chunks.astype("<u4")
            ids[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)] |= above << np.uint32(8)
            above = ids
        return above


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of every text, each followed by id 0, in order of
    ``doc_id`` below ``path`` (a new folder).

    Null texts count as empty. The order comes from a range shuffle; each task
    writes segments of about a million ids and counts from its own start. The
    small table ``parts`` then says where each task's ids start overall.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        number = start = held = 0
        doc_ids: list[int | None] = []
        coded: list[bytes] = []

        def segment() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in coded]
            row = (part, number, start, held, doc_ids, lengths, encode_ids(np.frombuffer(b"".join(coded), "<u4")))
            longs = pa.list_(pa.int64())
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.binary())
            names = ["part", "segment", "part_start", "n_ids", "doc_ids", "lengths", "codes"]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            texts = [x or "" for x in texts]
            for a, b in in_steps(texts):
                for doc_id, found in zip(ids[a:b], encoder.encode(texts[a:b])):
                    doc_ids.append(doc_id)
                    coded.append(found + b"\0\0\0\0")
                    held += len(coded[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield segment()
                        number, start, held, doc_ids, coded = number + 1, start + held, 0, [], []
        if doc_ids:
            yield segment()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(f"{path}/segments")
    parts = docs.sparkSession.read.schema(SEGMENTS).parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, codes in zip(*(column.to_pylist() for column in batch.columns)):
                ends = np.cumsum(lengths)
                data = Codes(codes).all().tobytes()
                ids = [data[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), lengths)]
                columns = (pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()))
                yield pa.RecordBatch.from_arrays(list(columns), ["doc_id", "start", "n_tokens", "ids"])

    parts = small_side(stage(spark.read.schema("part int, start long").parquet(f"{path}/parts")))
    found = spark.read.schema(SEGMENTS).parquet(f"{path}/segments").join(parts, "part")
    return found.select((F.col("start") + F.col("part_start")).alias("start"), "doc_ids", "lengths", "codes").mapInArrow(documents, DOCUMENTS)
