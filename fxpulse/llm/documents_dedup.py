"""Near-duplicate documents by b-bit MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fxpulse.llm.common import TEXT_MB, WORD, in_steps, releasing, small_side, stage
from fxpulse.llm.minhash import band_keys, low_bits, lowest_bits, minima
from fxpulse.llm.near_copies import group_near_copies

MINIMA = 128
#: 21 bands of 6: of pairs with similarity 0.85, 1 in 20,000 shares no band; of those with 0.8, 1 in 600.
BAND_ROWS = 6
SIGNED = "item long, n_shingles long, content binary, bands array<long>, bits array<long>, sketch long"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``words`` words.

    A-Z count as lower case and words end at ASCII white space. A text with
    fewer words has its whole sequence as its one shingle, one without words none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        return np.array([xxh3_64_intdigest(b" ".join(found))], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(found) - words + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(words):
        mixed = (mixed ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def near_duplicate_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id
    reachable by such links, itself included) and ``kept`` (whether it is that
    one). ``docs`` has ``doc_id`` (a long) and ``text``. Documents without words
    are linked with nothing. Rows that share a doc_id are one document; rows
    without one can't be referred to: they are kept, with a null component.

    Band keys of 128 minima find candidates. Two low bits of every minimum,
    packed into four numbers, then give an estimate of the similarity by
    counting equal pairs of bits (a quarter of unequal minima agree by chance,
    which is taken out); pairs far below the threshold go. The rest is decided
    on the full sets.
    """

    @releasing
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, texts = (column.to_pylist() for column in batch.columns)
            for a, b in in_steps([x or "" for x in texts]):
                sets = [shingle_set(x, words) for x in texts[a:b]]
                full = [i for i, x in enumerate(sets) if len(x)]
                ends = np.cumsum([len(sets[i]) for i in full], dtype=np.int64)
                bands: list = [None] * len(sets)
                bits, content, sketches = list(bands), list(bands), list(bands)
                if full:
                    hashes = np.concatenate([sets[i] for i in full])
                    found = minima((hashes >> np.uint64(32)).astype(np.uint32), np.append(0, ends[:-1]), ends, MINIMA)
                    for i, keys, low, sketch in zip(full, band_keys(found, BAND_ROWS), low_bits(found), lowest_bits(found)):
                        bands[i], bits[i], sketches[i], content[i] = keys, low, sketch, xxh3_128_digest(sets[i].tobytes())
                longs = pa.list_(pa.int64())
                columns = [items[a:b], [len(x) for x in sets], content, bands, bits, sketches]
                types = (pa.int64(), pa.int64(), pa.binary(), longs, longs, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, types)], ["item", "n_shingles", "content", "bands", "bits", "sketch"]
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("item"), F.col("text").cast("string"))
    signed = stage(texts.mapInArrow(sign, SIGNED), TEXT_MB)
    items = signed.where("item IS NOT NULL AND content IS NOT NULL")

    def screen(pairs: DataFrame, least: float) -> DataFrame:
        bits = items.select("item", "bits")
        near = pairs.join(bits.toDF("a", "_x"), "a").join(bits.toDF("b", "_y"), "b")
        unequal = F.zip_with("_x", "_y", lambda x, y: x.bitwiseXOR(y))
        # A pair of bits differs if either does: fold it into its low bit and count.
        either = lambda x: F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
        differ = F.aggregate(F.transform(unequal, either), F.lit(0), lambda s, x: s + x)
        estimate = 1 - differ / MINIMA / 0.75
        return near.where(estimate >= least - 0.2).select("a", "b").distinct()

    def wanted_texts(wanted: DataFrame) -> DataFrame:
        found = texts.join(small_side(wanted), F.col("item") == F.col("wanted"), "left_semi")
        return found.toDF("item", "text").where(F.col("text").rlike(WORD))

    groups = group_near_copies(items, wanted_texts, lambda texts: [shingle_set(x, words) for x in texts], percent, screen)
    groups = groups.distinct().withColumnRenamed("item", "_item")
    return signed.join(groups, F.col("item") == F.col("_item"), "left").select(
        F.col("item").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "item").alias("component_id"),
        (F.coalesce("component", "item").eqNullSafe(F.col("item"))).alias("kept"),
    )
