"""The operators as they run over stored tables, against plain Python."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxpulse.llm import embedding_dedup, queries
from fxpulse.llm.quality import good_patterns
from fxpulse.llm.tokens import tokenizer_path
from fxpulse.llm.urls import filter_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ba", "né", "tor", "li", "q", "漢", "ish", "Om"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + "\n" * (rng.random() < 0.05) for _ in range(n))


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    """Documents with odd texts, copies, ids with gaps and a hot source."""
    same = prose(1, 90)
    # Credentials made up for the test.
    keys = ["Token: 'abcdefgh12' secret=short", "AKIA" + "QX7" * 6 + " " + "0af" * 12, "API_KEY=" + "f0" * 20 + "\nPassWd : \"zzzzzzzz\""]
    texts = [same, same, "", None, " \t\n", "one", "a b c a b c a b c", "x\n\nx\n x", "#$% ok | <b>", "\x1f odd\u2028space \u00a0", *keys]
    texts += [prose(2, 6000), *[prose(i, 7 * i) for i in range(3, 40)]]
    return [(3 * i + 1, text, ("en", "fr", None)[i % 3], None if i % 11 == 5 else "aab"[i % 3]) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text")).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def found(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select("doc_id", *columns).collect()}


def test_mixed_words_meet_their_targets(spark, tables, rows):
    got = found(queries.source_mix(spark, tables), "source", "size", "source_size", "target", "taken")
    sizes = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len(words_of(text))
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, open_sources, left = {}, set(sizes), sum(sizes.values())
    while open_sources:
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in full} if full else share
        left -= sum(3 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    assert len(got) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for doc_id, text, _, source in rows:
        own_source, size, source_size, target, words = got[doc_id]
        assert (own_source, size, source_size) == (source, len(words_of(text)), sizes[source])
        assert target == pytest.approx(targets[source]) and 0 <= words <= 3 * size and (not size or words % size == 0)
        taken[source] += words
    longest = {s: max(len(words_of(r[1])) for r in rows if r[3] == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)


def encoded(rows, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path(name))
    return {r[0]: np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4") for r in rows}


def test_packed_pieces_are_the_documents_ids(spark, tables, rows):
    want = {
        (doc_id, at // 2048): (at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes()))
        for doc_id, ids in encoded(rows, "word_bpe_49k.json").items()
        for at in range(0, len(ids), 2048)
    }
    packed = queries.packed_sequences(spark, tables).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == want and len(packed) == len(want)
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048 and len(filled) <= -(-sum(filled.values()) // 2048) + 1


def test_token_files_hold_all_ids_in_order(spark, tables, rows):
    got, start = found(queries.token_file_documents(spark, tables), "start", "n_tokens", "ids_crc32"), 0
    for doc_id, ids in encoded(rows, "byte_bpe_50k.json").items():
        assert got.pop(doc_id) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got


def test_secret_digests(spark, tables, rows):
    kinds = {
        "assign": (r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    got = found(queries.document_secrets(spark, tables), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    for doc_id, text, *_ in rows:
        spans = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        joined = ",".join(x[2] for x in sorted(spans))
        assert got[doc_id][:3] == tuple(sum(x[1] == k for x in spans) for k in range(3))
        assert got[doc_id][3] == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) - {""} <= set(got[doc_id][4].split(","))
    assert sum(x[0] for x in got.values()) == 3 and sum(x[2] for x in got.values()) == 2


def test_held_out_documents_and_languages(spark, tables, rows):
    got = found(queries.document_languages(spark, tables), "held_out", "lang_pred", "score")
    for doc_id, text, *_ in rows:
        held_out, lang, score = got[doc_id]
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        assert (lang == "und") == (not any(map(str.isalpha, text or ""))) and lang in ("und", "en", "fr")


def test_quality_measures(spark, tables, rows):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    got = found(queries.document_quality(spark, tables), *columns)
    for doc_id, text, *_ in rows:
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed, kept = got[doc_id]
        assert (n_words, word_chars) == (len(words), sum(map(len, words)))
        assert (n_symbols, n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert again is None or n_repeat_words == len(again)
        assert failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words) and not (failed and kept)
    assert any(x[-1] for x in got.values())


def test_a_rule_that_objects_at_random_decides_nothing():
    counts, rng = {}, random.Random(6)
    for i in range(20_000):
        bad = i % 10 == 0
        votes = "".join("-" if rng.random() < (0.9 if bad else 0.002) else "+" for _ in range(3)) + rng.choice("+++++++++-")
        counts[votes] = counts.get(votes, 0) + 1
    good = good_patterns(counts)
    assert "++++" in good and "+++-" in good and "---+" not in good and "----" not in good


def test_near_duplicate_documents_keep_one(spark, tables, rows):
    got = found(queries.near_duplicate_groups(spark, tables), "n_shingles", "component_id", "kept")
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
        size = len({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}) if words else 0
        first = rows[0][0] if text == rows[0][1] else doc_id
        assert got[doc_id] == (size, first, doc_id == first)


def test_page_verdicts(spark):
    hosts = ["org", "a.Example.ORG", "example.org", "xexample.org", "news.com", "com", "com.net", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/es/1", "/en/12", "/en/2", "/fr/x", "/de/?q=/fr/", "#/de/", "?/es/")]
    urls += [None, "", "example.org/es/", "://com/de/", "a://b://c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("com.net/en/2",), ("example.org/en/2",), (None,), ("",)], "address string")
    for r in queries.page_verdicts(pages, listed).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [x for x in queries.HOST_RULES if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        rule = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == (rule.verdict if rule else "block" if host + path == "com.net/en/2" else "allow")


def test_a_long_list_of_addresses(spark):
    assert [filter_words(n) for n in (0, 6, 7, 10**9)] == [1, 1, 2, 1 << 20]
    listed = spark.range(40_000).select(F.concat(F.lit("a.net/"), "id").alias("address"))
    pages = spark.range(0, 80_000, 7).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a.net/"), "id").alias("url"))
    verdicts = queries.page_verdicts(pages, listed)
    assert verdicts.where((F.col("verdict") == "block") != (F.col("page_id") < 40_000)).isEmpty()


@pytest.mark.parametrize("codewords", [12, 40])
def test_vector_groups_on_coarse_and_fine_grids(spark, tmp_path, monkeypatch, codewords):
    monkeypatch.setattr(embedding_dedup, "CODEWORDS", (codewords, 128))
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(150, 32)), 4, axis=0)
    vectors[1::2] += rng.normal(size=(300, 32)) * 0.3
    labels = [i % 12 // 4 for i in range(600)]
    rows = [(i, [float(x) for x in v], k) for i, (v, k) in enumerate(zip(vectors, labels))]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    least = np.arange(600)
    for _ in range(20):
        least = np.where(near, least, 600).min(axis=1)
    got = queries.near_duplicate_embeddings(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id, r.kept) for r in got] == [(near[i].sum() - 1, least[i], least[i] == i) for i in range(600)]


def test_finer_grids_for_larger_labels():
    assert [embedding_dedup.codewords_for(n) for n in (0, 30_000, 10**6, 10**9)] == [12, 12, 62, 128]


def test_columns_of_the_same_name_are_replaced(spark):
    from fxpulse.llm.language import identify_language, learn_profiles
    from fxpulse.llm.line_dedup import dedup_lines
    from fxpulse.llm.quality import judge_quality
    from fxpulse.llm.secrets import find_secrets

    docs = spark.createDataFrame([(1, "some text here", "en"), (2, None, None)], "doc_id long, text string, lang string")
    profiles = learn_profiles(docs)
    operators = [(find_secrets, ["secrets"]), (judge_quality, ["measures", "votes", "good"]), (dedup_lines, ["n_dropped"])]
    for operator, names in [*operators, (lambda df: identify_language(df, profiles), ["lang_pred", "score"])]:
        plain = operator(docs)
        clashing = operator(docs.withColumns({x: F.lit("before") for x in names}))
        columns = ["doc_id", "text", *names]
        assert sorted(clashing.columns) == sorted(plain.columns)
        assert clashing.select(columns).orderBy("doc_id").collect() == plain.select(columns).orderBy("doc_id").collect()
