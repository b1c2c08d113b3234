"""Align the tokens that two tokenizers give for the same texts.

The tokens' ends, as byte offsets, are two sorted lists A and B. Where both
hold the same offset, the tokens up to there form a group that covers the same
bytes; tokens whose bytes overlap are linked. Both follow from merging the
lists. The merge is divided along its path: on each of many equally spaced
diagonals (place in A + place in B = constant) a binary search finds where the
path crosses, so all pieces between crossings have equal work and need nothing
from each other. numpy takes one step of every piece at a time. A piece
emits the overlaps it passes, and groups that cross pieces come together as the
common ends are counted through.

How often two ids are linked in all texts is counted in tasks first. The
frequent pairs go to all tasks; the others, which are rare and so not skewed,
are joined by a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpulse.llm.common import in_steps, stage

#: Merged ends in one piece.
PIECE = 64
#: Pairs of ids whose counts every task gets (16 bytes each).
FREQUENT_PAIRS = 1_000_000
#: Pairs of ids that a task counts before it hands them on.
COUNTED_PAIRS = 4_000_000
#: How pre-tokenized words are split by the byte-level tokenizer.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKENS = "row long, doc_id long, a binary, b binary"
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rest array<struct<pair:long,n:long>>"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers(NamedTuple):
    """Encoders of lists of texts, and the bytes of each id."""

    encode_a: object
    encode_b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]


@lru_cache(1)
def load_tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """A byte-level BPE from a tokenizers file and a sentencepiece model.

    In the first one's vocabulary, ids are in order of merging, so tiktoken
    gives the same ids from it, several times faster.
    """
    import sentencepiece
    import tiktoken

    with open(byte_level, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"] for x in content["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    bytes_b = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
    return Tokenizers(
        lambda texts: [encoding.encode_ordinary(text) for text in texts],
        lambda texts: model.encode(texts, num_threads=1),
        [x for x, _ in sorted(ranks.items(), key=lambda item: item[1])],
        bytes_b,
    )


def merge_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps between tokens that end at the ascending offsets ``a`` and
    ``b`` (the last ones are equal, no token is empty).

    Returns the places in ``a`` and in ``b`` of each overlapping pair, in
    order, and whether both tokens of the pair end together.
    """
    diagonals = np.arange(0, len(a) + len(b), PIECE)
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():  # the path crosses before the first a that comes after its b
        middle = (low + high) // 2
        before = a[np.minimum(middle, len(a) - 1)] <= b[np.minimum(diagonals - middle - 1, len(b) - 1)]
        searching = low < high
        low = np.where(searching & before, middle + 1, low)
        high = np.where(searching & ~before, middle, high)
    i, j = low, diagonals - low
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    found_i, found_j = np.empty((2, len(diagonals), PIECE), np.int32)
    kinds = np.zeros((len(diagonals), PIECE), np.int8)  # 0: nothing, 1: an overlap, 2: one with a common end
    for step in range(PIECE):
        end_a, end_b = a[i], b[j]
        found_i[:, step], found_j[:, step] = i, j
        from_a = end_a <= end_b
        # An end of b that has just been met in a closes nothing new.
        new = from_a | (a[i - 1] != end_b) | (i == 0)
        kinds[:, step] = np.add(new, end_a == end_b, dtype=np.int8)
        i, j = np.minimum(i + from_a, len(a) - 1), j + ~from_a
    kinds.ravel()[len(a) + len(b) - 2 :] = 0
    kept = kinds > 0
    return found_i[kept], found_j[kept], kinds[kept] == 2


class _Aligned:
    """Links and groups of many documents' tokens, one after the other."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray):
        self.n_a, self.n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        self.a, self.b = (np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int64) for side in (a, b))
        none = np.zeros(0, np.int64)
        ends = np.cumsum(sizes_a[self.a]), np.cumsum(sizes_b[self.b])
        self.of_a, self.of_b, self.common = merge_ends(*ends) if len(self.a) else (none, none, none.astype(bool))
        documents = np.repeat(np.arange(len(a)), self.n_a)
        self.document = documents[self.of_a]
        self.n_links = np.bincount(self.document, minlength=len(a))
        self.n_groups = np.bincount(self.document[self.common], minlength=len(a))

    def pairs(self, width: int) -> np.ndarray:
        """One number for each link's two ids."""
        return self.a[self.of_a] * width + self.b[self.of_b]

    def group_texts(self, written: list[bytes]) -> list[bytes]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``. ``written`` holds
        every id four times: as it is, and after a comma, a semicolon and a bar."""
        quarter = len(written) // 4
        ends_a, ends_b = self.of_a[self.common] + 1, self.of_b[self.common] + 1  # of groups
        in_a, in_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        at_a = np.arange(len(self.a)) + np.repeat(ends_b - in_b, in_a)
        at_b = np.arange(len(self.b)) + np.repeat(ends_a, in_b)
        out = np.empty(len(self.a) + len(self.b), np.int64)
        out[at_a], out[at_b] = self.a + quarter, self.b + quarter
        starts = ends_a - in_a + ends_b - in_b
        out[starts] += quarter
        out[starts + in_a] += 2 * quarter
        ends = np.cumsum(self.n_a + self.n_b)
        firsts = (ends - self.n_a - self.n_b)[self.n_a > 0]
        out[firsts] -= 2 * quarter
        return [b"".join(map(written.__getitem__, out[end - n : end].tolist())) for end, n in zip(ends.tolist(), (self.n_a + self.n_b).tolist())]


class _Counts:
    """Looks up numbers by pair: a table by hash, the few that share a place by search."""

    def __init__(self, pairs: np.ndarray, values: np.ndarray):
        order = np.argsort(pairs)
        self._pairs, self._values = pairs[order], values[order]
        self._bits = max(4, int(2 * len(pairs)).bit_length())
        self._table = np.full(1 << self._bits, len(pairs), np.int32)
        self._table[self._places(self._pairs)] = np.arange(len(pairs))
        self._padded = np.append(self._pairs, -1), np.append(self._values, 0)

    def _places(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The pairs' numbers, 0 for unknown ones."""
        at = self._table[self._places(pairs)]
        found = self._padded[1][at]
        missed = np.flatnonzero(self._padded[0][at] != pairs)
        searched = np.searchsorted(self._pairs, pairs[missed])
        known = self._padded[0][searched] == pairs[missed]
        found[missed] = np.where(known, self._padded[1][searched], 0)
        return found


def _ids(values: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in values]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in every text.

    ``byte_level`` is a byte-level BPE file (A), ``pieces`` a sentencepiece
    model (B); both encode the text with a space before it, and special tokens'
    strings count as plain text. Returns ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of ``n_groups`` and of ``n_links`` (pairs of tokens
    that overlap), and ``groups_sha256``, a digest of the groups' ids. A
    pair of ids counts as often as it is linked in all documents:
    ``count_sum`` adds this up over the document's links, and ``n_best`` counts
    links to the A id that the B id is linked with most (ties included).

    ``docs`` has ``doc_id`` (a long) and ``text``; other columns are left out.
    Null and empty texts, and those that a tokenizer alters, have no tokens:
    numbers are 0 and the digest is empty. Rows that share a ``doc_id`` are
    documents of their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(byte_level, pieces)
        if max(len(tokenizers.bytes_a), len(tokenizers.bytes_b)) > 1 << 16:
            raise ValueError("vocabularies may have at most 65,536 ids")
        for batch in batches:
            rows, ids, texts = (column.to_pylist() for column in batch.columns)
            for start, end in in_steps([x or "" for x in texts]):
                found = [(b"", b"")] * (end - start)
                full = [i for i in range(end - start) if texts[start + i]]
                spaced = [" " + texts[start + i] for i in full]
                tokens = zip(full, spaced, tokenizers.encode_a(spaced), tokenizers.encode_b([x[1:] for x in spaced]))
                for i, text, a, b in tokens:
                    same = text.encode()
                    if b"".join(map(tokenizers.bytes_a.__getitem__, a)) == same == b"".join(map(tokenizers.bytes_b.__getitem__, b)):
                        found[i] = np.array(a, "<u2").tobytes(), np.array(b, "<u2").tobytes()
                columns = [pa.array(rows[start:end]), pa.array(ids[start:end], pa.int64()), *(pa.array(x, pa.binary()) for x in zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "a", "b"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, _Aligned, int]]:
        tokenizers = load_tokenizers(byte_level, pieces)
        sizes = [np.array([len(x) for x in side], np.int64) for side in (tokenizers.bytes_a, tokenizers.bytes_b)]
        for batch in batches:
            rows, ids, a, b = (column.to_pylist() for column in batch.columns)
            for start, end in in_steps(a):
                yield rows[start:end], ids[start:end], _Aligned(_ids(a[start:end]), _ids(b[start:end]), *sizes), len(sizes[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros((2, 0), np.int64)
        for _, _, found, width in aligned(batches):
            new, n = np.unique(found.pairs(width), return_counts=True)
            pairs, places = np.unique(np.append(pairs, new), return_inverse=True)
            counts = np.bincount(places, np.append(counts, n), len(pairs)).astype(np.int64)
            if len(pairs) > COUNTED_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts), pa.array(pairs % width)], ["pair", "n", "b"])
                pairs, counts = np.zeros((2, 0), np.int64)
        width = len(load_tokenizers(byte_level, pieces).bytes_b)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts), pa.array(pairs % width)], ["pair", "n", "b"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tokens = stage(texts.mapInArrow(encode, TOKENS))
    counted = stage(tokens.mapInArrow(count, "pair long, n long, b long").groupBy("pair", "b").agg(F.sum("n").alias("n")))
    most = counted.groupBy(F.col("b").alias("_b")).agg(F.max("n").alias("_most"))
    # Twice the count, plus 1 if it is the highest of the B id.
    marked = stage(
        counted.join(most, F.col("b") == F.col("_b")).select("pair", (2 * F.col("n") + (F.col("n") == F.col("_most")).cast("long")).alias("mark"))
    )
    size = F.floor(F.log2("mark")).cast("int")
    held, least = 0, 64
    for row in marked.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        if held + row["count"] > frequent_pairs:
            break
        held, least = held + row["count"], row["size"]
    frequent = marked.where(size >= least).toArrow()
    known = _Counts(*(frequent.column(x).to_numpy() for x in ("pair", "mark")))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(byte_level, pieces)
        numbers = range(max(len(tokenizers.bytes_a), len(tokenizers.bytes_b)))
        written = [b"%s%d" % (before, i) for before in (b"", b",", b";", b"|") for i in numbers]
        for rows, ids, found, width in aligned(batches):
            pairs = found.pairs(width)
            marks = known.of(pairs)
            add = lambda values: np.bincount(found.document, values, len(rows)).astype(np.int64)
            # Doubles are exact below 2**53; counts are added in two halves.
            high, low = marks >> 21, (marks >> 1) & 0xFFFFF
            rest = np.flatnonzero(marks == 0)
            keys = np.unique(np.stack([found.document[rest], pairs[rest]]), axis=1, return_counts=True) if len(rest) else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
            starts = np.searchsorted(keys[0][0], np.arange(len(rows) + 1)).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(keys[0][1]), pa.array(keys[1].astype(np.int64))], ["pair", "n"])
            digests = [hashlib.sha256(x).hexdigest() if x else "" for x in found.group_texts(written)]
            sums = [found.n_a, found.n_b, found.n_groups, found.n_links, add(marks & 1), (add(high) << 20) + add(low)]
            columns = [pa.array(rows), pa.array(ids, pa.int64()), *map(pa.array, sums), pa.array(digests), pa.ListArray.from_arrays(starts, structs)]
            yield pa.RecordBatch.from_arrays(columns, [x.strip().split()[0] for x in ALIGNED.split(",")[:9]] + ["rest"])

    found = stage(tokens.mapInArrow(sum_up, ALIGNED))
    rest = found.select(F.col("row").alias("_row"), F.inline("rest")).join(marked.where(size < least), "pair").groupBy("_row")
    rest = rest.agg(F.sum(F.col("n") * (F.col("mark") % 2)).alias("_best"), F.sum(F.col("n") * F.floor(F.col("mark") / 2)).alias("_sum"))
    return found.join(rest, F.col("row") == F.col("_row"), "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )
