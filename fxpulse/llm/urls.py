"""Judge page addresses by host rules and by a list of blocked addresses.

The list may be far larger than the rules. A blocked Bloom filter of its
addresses, one 64-bit word for each, goes to all tasks; only addresses that it
lets through are joined with the list itself, which removes its false
positives. Everything is DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpulse.llm.common import small_side, stage

#: Addresses for each 64-bit word of the filter: under 2% false positives.
WORD_ADDRESSES = 6
#: Most words, 8 MB. Lists of over 6 million addresses let more pages through to the exact join.
MOST_WORDS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class HostRule(NamedTuple):
    """Fits ``host`` and its subdomains if the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path, both as they stand in the url;
    empty for a null url or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def canonical_url(url: Column) -> Column:
    """Host and path without what doesn't change the page: scheme, ``www.``,
    a slash at the end, the fragment and tracking parameters."""
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))
    return F.concat_ws(
        "?",
        F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/$", "")),
        F.when(F.size(kept) > 0, F.array_join(F.sort_array(kept), "&")),
    )


def filter_words(addresses: int) -> int:
    """Words of a filter for so many addresses."""
    return min(max(-(-addresses // WORD_ADDRESSES), 1), MOST_WORDS)


def _place(address: Column, words: int) -> tuple[Column, Column]:
    """Word of a filter of ``words`` and the four bits in it for an address."""
    bits = F.xxhash64(address, F.lit(1))
    mask = F.lit(0).cast("long")
    for k in range(4):
        bit = F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(F.xxhash64(address), F.lit(words)), mask


def bloom_filter(addresses: DataFrame, words: int) -> Column:
    """The filter of the column ``address`` as an array of ``words`` words."""
    word, mask = _place(F.col("address"), words)
    filled = addresses.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("mask"))
    every = addresses.sparkSession.range(words).withColumnRenamed("id", "word")
    every = every.join(filled, "word", "left").select(F.struct("word", F.coalesce("mask", F.lit(0)).alias("mask")).alias("x"))
    return every.agg(F.sort_array(F.collect_list("x"))["mask"].alias("words")).scalar()


def judge_urls(pages: DataFrame, rules: list[HostRule], listed: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to rows
    with a ``url``.

    The rule with the longest host and path that fits decides; ``rule`` is that
    text, or null. Without one, the url is blocked if its canonical form is
    among ``address`` in ``listed``, else allowed. All rows stay. Columns of
    those four names are replaced.
    """
    host, path = url_parts(F.col("url"))
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [(F.col("host") == r.host) | F.col("host").endswith("." + r.host) for r in ordered]
    fits = [fit & F.col("path").startswith(r.path) for fit, r in zip(fits, ordered)]
    rule = F.coalesce(*[F.when(fit, r.host + r.path) for fit, r in zip(fits, ordered)], F.lit(None).cast("string"))
    ruled = F.coalesce(*[F.when(fit, r.verdict) for fit, r in zip(fits, ordered)], F.lit(None).cast("string"))

    listed = stage(listed.select("address").where("address <> ''").distinct())
    words = filter_words(listed.count())
    word, mask = _place(F.col("_address"), words)
    possible = F.get(bloom_filter(listed, words), word.cast("int")).bitwiseAND(mask) == mask
    judged = (
        pages.withColumns({"host": host, "path": path, "_address": canonical_url(F.col("url"))})
        .withColumns({"rule": rule, "verdict": ruled})
        .withColumn("_possible", F.coalesce(possible & F.col("verdict").isNull(), F.lit(False)))
    )
    exact = small_side(listed.withColumnRenamed("address", "_listed"))
    hits = judged.where("_possible").join(exact, F.col("_address") == F.col("_listed"), "left")
    hits = hits.withColumn("verdict", F.when(F.col("_listed").isNotNull(), "block").otherwise("allow")).drop("_listed")
    others = judged.where("NOT _possible").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    return others.unionByName(hits).drop("_address", "_possible")
