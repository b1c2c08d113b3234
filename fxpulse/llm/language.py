"""Language identification with high-dimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each shifted by its place, so that "the" and
"het" differ. The sum over all such runs of a language's texts is the
language's profile. A text belongs to the language whose profile has the
highest cosine with the text's own sum.

That cosine is linear in the runs: each run's product with the profiles is
worked out once in a task and then looked up for every occurrence. The length
of the text's own vector is the same for all languages and cancels out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxpulse.llm.common import in_steps

DIMENSIONS = 2048
#: Letters share this many vectors, by code point; 0 stands for what is between words.
LETTERS = 251
UNKNOWN = "und"


class Profiles(NamedTuple):
    names: list[str]
    vectors: np.ndarray


@lru_cache(1)
def _letter_numbers() -> np.ndarray:
    """By code point, the letter's vector number, 0 for all but letters."""
    return np.array([i % LETTERS + 1 if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint8)


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the runs around each letter, and the text of each run."""
    lower = [x.lower() for x in texts]
    letters = _letter_numbers()[np.frombuffer(" ".join(["", *lower, ""]).encode("utf-32-le", "surrogatepass"), "<u4")]
    owners = np.repeat(np.arange(len(lower)), [len(x) + 1 for x in lower])
    middle = letters[1:-1] > 0
    runs = (letters[:-2].astype(np.int32) * (LETTERS + 1) + letters[1:-1]) * (LETTERS + 1) + letters[2:]
    return runs[middle], owners[: len(middle)][middle]


class _RunTable:
    """Numbers the runs met so far from 1 and builds their vectors."""

    def __init__(self):
        # LETTERS + 1 is below 256, so one number a run fits in a plain table.
        self.rows = np.zeros((LETTERS + 1) ** 3, np.int32)
        self.known = np.zeros(1, np.int32)
        signs = np.random.default_rng(6).integers(0, 2, (LETTERS + 1, DIMENSIONS), np.int8) * 2 - 1
        self._places = [np.roll(signs, 2 - k, axis=1) for k in range(3)]

    def add(self, runs: np.ndarray) -> np.ndarray:
        """Number new runs and return them."""
        new = np.unique(runs[self.rows[runs] == 0])
        self.rows[new] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = np.append(self.known, new)
        return new

    def vectors(self, runs: np.ndarray) -> np.ndarray:
        a, b, c = self._places
        n = LETTERS + 1
        return (a[runs // n // n] * b[runs // n % n] * c[runs % n]).astype(np.float64)

    def in_blocks(self, runs: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for i in range(0, len(runs), 2000):
            yield slice(i, i + 2000), self.vectors(runs[i : i + 2000])


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles of all values of ``lang`` from every ``text`` with one.

    Tasks count runs and send one vector a language; only the sums, one vector
    a language, reach the driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = _RunTable(), {}
        for batch in batches:
            langs, texts = (column.to_pylist() for column in batch.columns)
            for a, b in in_steps(texts):
                runs, owners = _runs(texts[a:b])
                table.add(runs)
                numbers, of_text = table.rows[runs], np.array(langs[a:b], object)[owners]
                for lang in set(langs[a:b]):
                    found = np.bincount(numbers[of_text == lang], minlength=len(table.known))
                    found[: len(counts.get(lang, ()))] += counts.get(lang, np.zeros(0, np.int64))
                    counts[lang] = found
        for lang, found in counts.items():
            total = np.zeros(DIMENSIONS)
            for block, vectors in table.in_blocks(table.known[: len(found)]):
                total += found[block] @ vectors
            columns = [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "at", "value"])

    texts = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang IS NOT NULL AND text IS NOT NULL")
    sums = texts.mapInArrow(bundle, "lang string, at int, value long").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("v")).orderBy("lang").collect()
    vectors = np.array([r["v"] for r in rows], float).reshape(len(rows), DIMENSIONS)
    return Profiles([r["lang"] for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``.

    The score is the best cosine's share of the sum of all languages' cosines
    (those below 0 count as 0), so it lies between 0 and 1. Texts that are null
    or have no letter, and all texts if no language was learned, get "und" and 0.
    Columns of those two names are replaced.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    @F.pandas_udf(T.StructType(fields))
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, products = _RunTable(), np.zeros((1, len(profiles.names)))
        names = np.array([*profiles.names, UNKNOWN], object)
        for batch in batches:
            texts, parts = [x or "" for x in batch], []
            for a, b in in_steps(texts):
                runs, owners = _runs(texts[a:b])
                new = [vectors @ profiles.vectors.T for _, vectors in table.in_blocks(table.add(runs))]
                products = np.concatenate([products, *new])
                numbers = table.rows[runs]
                parts.append(np.stack([np.bincount(owners, p[numbers], b - a) for p in products.T] + [np.bincount(owners, minlength=b - a)], 1))
            sums = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            cosines, seen = np.maximum(sums[:, :-1], 0), sums[:, -1] > 0
            if not profiles.names:
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            best = np.where(seen, sums[:, :-1].argmax(axis=1), len(names) - 1)
            score = np.where(seen, cosines.max(axis=1) / np.maximum(cosines.sum(axis=1), 1e-9), 0.0)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    found = docs.withColumn("_found", compare(F.col(text).cast("string")))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
