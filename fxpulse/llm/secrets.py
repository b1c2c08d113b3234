"""Find secrets in texts by rules behind a trigram index.

Every rule is a regular expression. From its parsed form follow strings of
which a match must hold one, and so trigrams without which a text can't match.
Each task indexes its batch of texts by those trigrams, combines their postings
for every rule and runs the expression on the texts that are left. Rules
without such trigrams are run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxpulse.llm.common import in_steps


class Rule(NamedTuple):
    """Matches count if ``group`` (0: the whole match) has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


CREDENTIALS = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),  # the same runs as [0-9a-f]+ with 32 characters or more
)
#: Formats that name themselves.
MARKED_KEYS = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
_MOST_STRINGS = 64


def _exact(node: tuple) -> set[str] | None:
    """All strings that a parsed node matches, in lower case, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and len(value) <= 6 and all(x[0] is op.LITERAL for x in value):
        return {chr(x[1]).lower() for x in value}
    if kind is op.SUBPATTERN:
        return _exact_all(value[-1])
    if kind is op.BRANCH:
        found = [_exact_all(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        inner = _exact_all(value[2])
        return None if inner is None else inner | {""}
    return None


def _exact_all(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _exact(node)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {x + y for x, y in product(found, more)}
    return found


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match holds one of each set."""
    clauses, run = [], {""}
    for node in [*parser.parse(pattern), None]:
        more = node and _exact(node)
        if more and len(run) * len(more) <= _MOST_STRINGS:
            run = {x + y for x, y in product(run, more)}
            continue
        clauses.append(run)
        run = more or {""}
    return [x for x in clauses if min(map(len, x)) >= 3 and all(map(str.isascii, x))]


def trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


class TrigramIndex:
    """Postings of the wanted trigrams over a list of texts."""

    def __init__(self, texts: list[str], wanted: set[str]):
        data = [x.encode("utf-8", "surrogatepass").lower() for x in texts]
        codes = np.frombuffer(b"\0\0".join([*data, b""]), np.uint8).astype(np.uint32)
        ends = np.cumsum([len(x) + 2 for x in data])
        codes = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
        number = lambda x: int.from_bytes(x.encode(), "big")
        looked_for = np.zeros(1 << 24, bool)
        looked_for[[number(x) for x in wanted]] = True
        at = np.flatnonzero(looked_for[codes])
        codes, owners = codes[at], np.searchsorted(ends, at, side="right")
        self._postings = {x: set(owners[codes == number(x)].tolist()) for x in wanted}

    def candidates(self, clauses: list[set[str]]) -> set[int]:
        """Texts with, for every clause, all trigrams of one of its strings."""
        return set.intersection(
            *(set().union(*(set.intersection(*(self._postings[t] for t in trigrams(x))) for x in c)) for c in clauses)
        )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = CREDENTIALS + MARKED_KEYS, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, rule, kind, end) in that order.

    Offsets count characters, the end is exclusive; ``rule`` is the rule's
    number. Matches of one rule don't overlap, those of different rules may.
    Whole texts are searched; null and empty ones give an empty array. A column
    ``secrets`` that is there before is replaced.
    """
    clauses = [required_strings(x.pattern) for x in rules]
    wanted = {t for clause in clauses for strings in clause for x in strings for t in trigrams(x)}
    fields = [("start", T.LongType()), ("rule", T.IntegerType()), ("kind", T.StringType()), ("end", T.LongType())]

    @F.pandas_udf(T.ArrayType(T.StructType([T.StructField(*x) for x in fields])))
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = [re.compile(x.pattern) for x in rules]
        for batch in batches:
            texts = [x or "" for x in batch]
            found: list[list[dict]] = [[] for _ in texts]
            for a, b in in_steps(texts):
                index = TrigramIndex(texts[a:b], wanted)
                for number, (rule, expression, needs) in enumerate(zip(rules, compiled, clauses)):
                    for i in sorted(index.candidates(needs)) if needs else range(b - a):
                        for m in expression.finditer(texts[a + i]):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                found[a + i].append({"start": m.start(), "rule": number, "kind": rule.kind, "end": m.end()})
            yield pd.Series([sorted(x, key=lambda s: (s["start"], s["rule"])) for x in found])

    return docs.withColumn("secrets", search(F.col(text).cast("string")))
