"""Drop lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fxpulse.llm.common import TEXT_MB, in_steps, releasing, small_side, stage, stage_large
from fxpulse.llm.minhash import band_keys, low_bits, lowest_bits, minima, near_by_bits, screen_pairs
from fxpulse.llm.near_copies import BLOCK_KEYS, group_near_copies

#: Short, so that one changed character leaves 80% in common from 39 characters
#: on, or a few more if the line repeats itself.
SHINGLE = 4
#: 14 bands of 5: of lines with similarity 0.8, 99.6% share a band, of those with 0.85 all but 1 in 3,600.
BANDS, BAND_ROWS = 14, 5
#: Minima whose two low bits are kept. They tell lines apart without their texts:
#: an estimate is off by 0.08 on average, so only pairs 0.25 below a limit go.
KEPT_BITS, SLACK = 64, 0.25
#: Characters hashed at once, few enough for the processor's cache.
HASHED_CHARS = 1 << 16
#: Members of small blocks that are sifted together, on average.
SIFTED = 20_000
SIGNED = "doc_id long, line int, content binary, bands array<long>, bits array<long>, sketch long"


def _shingle_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of the ``SHINGLE`` characters from each place on."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    room = np.empty_like(codes)  # reused: fresh memory costs more than the arithmetic

    def fold(bits: int, source: np.ndarray) -> np.ndarray:
        folded = np.right_shift(source, np.uint64(bits), out=room[: len(source)])
        return np.bitwise_xor(folded, source, out=folded)

    width = 1
    while width < SHINGLE:
        right = fold(29, codes[width:])
        codes = codes[:-width]
        codes *= np.uint64(0x9E3779B97F4A7C15)
        codes += right
        width *= 2
    np.multiply(fold(32, codes), np.uint64(0xD6E8FEB86659FD93), out=codes)
    return fold(32, codes)


def shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """For each line the sorted 48-bit hashes of its distinct runs of
    ``SHINGLE`` characters."""
    sets: list[np.ndarray] = []
    for a, b in in_steps(lines, HASHED_CHARS):
        # Many lines in one pass, told apart by the 16 bits above their hashes.
        numbers = np.arange(b - a, dtype=np.uint64) << np.uint64(48)
        owners = np.repeat(numbers, [len(x) for x in lines[a:b]])
        hashes = _shingle_hashes("".join(lines[a:b])) >> np.uint64(16)
        inside = owners[: len(hashes)] == owners[SHINGLE - 1 :]
        found = np.sort((owners[: len(hashes)] | hashes)[inside])
        found = found[np.diff(found, prepend=~found[:1]) != 0]
        sets += np.split(found & np.uint64((1 << 48) - 1), np.searchsorted(found, numbers[1:]))
    return sets


def repeated_lines(docs: DataFrame, least_chars: int = 30, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line to drop.

    Lines that are equal or whose sets of 4-character shingles share
    ``percent`` of their union belong together, also by way of others; the
    first by doc_id and line stays. Lines shorter than ``least_chars`` belong
    together only if they are equal: they are too often alike by chance. Blank
    lines always stay. Rows that share a doc_id are one document; rows without
    a doc_id or text have no lines.
    """

    @releasing
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            for a, b in in_steps(texts, HASHED_CHARS):
                rows = [
                    (doc_id, i, line)
                    for doc_id, text in zip(ids[a:b], texts[a:b])
                    for i, line in enumerate(text.split("\n"))
                    if line and not line.isspace()
                ]
                if not rows:
                    continue
                doc_ids, places, lines = zip(*rows)
                content = [xxh3_128_digest(x.encode("utf-8", "surrogatepass")) for x in lines]
                compared = [len(x) >= least_chars for x in lines]
                keys = bits = np.zeros(0, np.int64)
                sketches = np.zeros(len(lines), np.int64)
                if any(compared):
                    long = list(compress(lines, compared))
                    ends = np.cumsum([len(x) for x in long])
                    starts = np.append(0, ends[:-1])
                    # Windows that reach into the next line lie between the sets and belong to none.
                    found = minima(_shingle_hashes("".join(long)).astype(np.uint32), starts, ends - SHINGLE + 1, BANDS * BAND_ROWS)
                    keys, bits = band_keys(found, BAND_ROWS).ravel(), low_bits(found[:, :KEPT_BITS]).ravel()
                    sketches[compared] = lowest_bits(found)
                # Short lines have no band keys, so only equal ones meet.
                before = np.append(0, np.cumsum(compared)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(before * (len(x) // max(before[-1], 1)), x) for x in (keys, bits)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(places, pa.int32()), pa.array(content, pa.binary()), *lists, pa.array(sketches)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "content", "bands", "bits", "sketch"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    # Single numbers for lines: Spark aggregates those by hash, but has to sort for pairs.
    items = stage_large(texts.mapInArrow(sign, SIGNED).withColumn("item", F.monotonically_increasing_id()), TEXT_MB)
    places = items.select("item", "doc_id", "line")

    def wanted_lines(wanted: DataFrame) -> DataFrame:
        found = stage(places.join(small_side(wanted), F.col("item") == F.col("wanted")).drop("wanted"))
        of_docs = small_side(stage(found.select("doc_id").distinct()))
        lines = texts.join(of_docs, "doc_id", "left_semi").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        return lines.join(small_side(found), ["doc_id", "line"]).select("item", "text")

    bits = items.select("item", "bits")

    def screen(pairs: DataFrame, least: float) -> DataFrame:
        return screen_pairs(pairs, bits, least - SLACK)

    def sift(dealt: DataFrame) -> DataFrame:
        def near(table: pa.Table) -> pa.Table:
            at = np.stack([table.column(x).to_numpy() for x in BLOCK_KEYS])
            order = np.lexsort(at)
            block = np.cumsum(np.append(True, (np.diff(at[:, order]) != 0).any(axis=0)))
            signs = table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(order), -1)[order]
            kept = near_by_bits(signs, block, table.column("group").to_numpy()[order], percent / 100 - SLACK)
            return table.take(pa.array(np.sort(order[kept]))).drop(["bits"])

        lot = F.pmod(F.xxhash64(*BLOCK_KEYS), F.lit(1 + dealt.count() // SIFTED))
        return dealt.join(bits, "item").groupBy(lot.alias("lot")).applyInArrow(near, dealt.schema)

    groups = group_near_copies(items.select("item", "content", "bands", "sketch"), wanted_lines, shingle_sets, percent, screen, sift)
    joined = stage(groups.where("item <> component"))
    members = joined.union(joined.select("component", "component").distinct())
    found = stage(members.join(places, "item").select("component", F.struct("doc_id", "line").alias("place")))
    firsts = small_side(stage(found.groupBy("component").agg(F.min("place").alias("first"))))
    return found.join(firsts, "component").where("place <> first").select("place.*").distinct()


def dedup_lines(docs: DataFrame, least_chars: int = 30, percent: int = 80) -> DataFrame:
    """``docs`` without the lines of ``repeated_lines`` in ``text``, and with
    ``n_dropped``, the number of lines that went. All rows and other columns
    stay, but a column ``n_dropped`` that is there before is replaced; a document
    whose every line is a copy is left with an empty text."""
    dropped = repeated_lines(docs, least_chars, percent).groupBy(F.col("doc_id").alias("_doc_id"))
    dropped = small_side(stage(dropped.agg(F.collect_set("line").alias("_lines"))))
    rest = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i))
    return (
        docs.join(dropped, F.col("doc_id") == F.col("_doc_id"), "left")
        .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
        .withColumn("n_dropped", F.coalesce(F.size("_lines"), F.lit(0)))
        .drop("_doc_id", "_lines")
    )
