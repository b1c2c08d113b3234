"""Quality rules combined by weak supervision.

Each rule votes for or against a document or abstains. Nobody says how far a
rule can be trusted: expectation maximisation estimates every rule's accuracy
from where the rules agree, and a document stays if the posterior probability
that it is good reaches the threshold. One odd trait thus doesn't cost a
document its place, as it would if every rule had to pass.

The rules' votes are all that the estimate needs, and six rules give at most
729 patterns of votes, so the driver gets a table of that size whatever the
number of documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouted", "n_marks")
_SYMBOL = re.compile(r"[#*$%&|<>]+")


def measure_text(text: str | None) -> tuple[int, ...]:
    """The numbers in ``MEASURES`` for one text; all 0 for null.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line, ``n_repeat_words`` the words in 3-word
    windows found more than once, ``n_shouted`` words of two or more letters in
    capitals, ``n_marks`` words without any letter or digit.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at ASCII white space only
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), -1
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    text = text or ""
    plain = text.split()
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "surrogatepass")),
        sum(map(len, _SYMBOL.findall(text))),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(str.isupper, plain)) - sum(len(x) == 1 for x in filter(str.isupper, plain)),
        sum(1 for x in plain if len(x) < 4 and not any(map(str.isalnum, x))),
    )


@F.pandas_udf(T.StructType([T.StructField(x, T.LongType()) for x in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(x) for x in texts], columns=MEASURES)


def rule_votes(m: Column) -> list[Column]:
    """Votes of all rules on the struct ``m``: '+' good, '-' bad, '0' abstain."""

    def rule(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, "+").when(value >= bad, "-").otherwise("0")

    words, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    def unless_short(vote: Column) -> Column:
        """A line said twice tells nothing about a text of a few lines."""
        return F.when(m["n_words"] < 50, "0").otherwise(vote)

    return [
        rule(m["n_symbols"] / chars, 0.02, 0.1),
        unless_short(rule(m["n_repeat_words"] / words, 0.2, 0.4)),
        rule(m["n_shouted"] / words, 0.1, 0.3),
        rule(m["n_marks"] / words, 0.05, 0.2),
        unless_short(rule(m["n_dup_lines"] / words, 0.01, 0.05)),
        F.when(m["n_words"] == 0, "0").otherwise(rule(F.abs(m["word_chars"] / words - 6), 3.5, 6)),
    ]


def good_patterns(counts: dict[str, int], threshold: float = 0.5, rounds: int = 50) -> list[str]:
    """Vote patterns whose posterior probability of a good document is at least
    ``threshold``.

    Expectation maximisation over the counted patterns, from the guess that
    documents with a vote against are bad. Each rule has its own chances of a
    vote against, for good and for bad documents; abstaining says nothing. The
    rules' limits are set so that good documents rarely reach them, and the
    estimate holds on to that: it counts as many votes again as there are, with
    1 in 500 against. Otherwise a flaw that comes alone would pass as normal.
    """
    total = sum(counts.values())
    posterior = {votes: 0.1 if "-" in votes else 0.9 for votes in counts}
    for _ in range(rounds if total else 0):
        share = min(max(sum(posterior[v] * k for v, k in counts.items()) / total, 0.05), 0.95)
        scores = {votes: math.log(share / (1 - share)) for votes in counts}
        for j in range(len(next(iter(counts)))):
            cast = {v: k for v, k in counts.items() if v[j] != "0"}
            good = sum(posterior[v] * k for v, k in cast.items())
            against = {v: k for v, k in cast.items() if v[j] == "-"}
            alarms = sum(posterior[v] * k for v, k in against.items())
            false_alarm = (alarms + 0.002 * total + 0.01) / (good + total + 1)
            hit = (sum(against.values()) - alarms + 1) / (sum(cast.values()) - good + 4)
            for votes in cast:
                scores[votes] += math.log(false_alarm / hit if votes[j] == "-" else (1 - false_alarm) / (1 - hit))
        posterior = {votes: 1 / (1 + math.exp(-x)) for votes, x in scores.items()}
    return sorted(v for v, p in posterior.items() if p >= threshold)


def judge_quality(docs: DataFrame, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Add ``measures`` (see ``measure_text``), ``votes`` and ``good``.

    All rows and columns stay, but columns of those three names are replaced. An empty or null text gets the votes of a text
    without flaws; whoever wants a least length sets it on ``measures``.
    """
    judged = docs.withColumn("measures", measures(F.col(text).cast("string")))
    judged = judged.withColumn("votes", F.concat(*rule_votes(F.col("measures"))))
    counts = {row["votes"]: row["count"] for row in judged.groupBy("votes").count().collect()}
    return judged.withColumn("good", F.col("votes").isin(good_patterns(counts, threshold)))


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
