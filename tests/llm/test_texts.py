"""Text operators against brute force, on small made-up rows with odd ones."""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxpulse.llm.common import TEXT_MB, releasing, stage, stage_large
from fxpulse.llm.components import connected_components
from fxpulse.llm.documents_dedup import near_duplicate_documents, shingle_set
from fxpulse.llm.embedding_dedup import near_duplicate_vectors
from fxpulse.llm.language import identify_language, learn_profiles
from fxpulse.llm.line_dedup import dedup_lines, shingle_sets
from fxpulse.llm.mixing import mix_sources
from fxpulse.llm.near_copies import FEW, _possible_members
from fxpulse.llm.packing import best_fit_decreasing, pack_pieces, token_pieces
from fxpulse.llm.quality import judge_quality, measure_text
from fxpulse.llm.secrets import CREDENTIALS, find_secrets, required_strings
from fxpulse.llm.token_files import Codes, encode_ids, read_token_files, write_token_files
from fxpulse.llm.tokens import TextEncoder, tokenizer_path
from fxpulse.llm.urls import HostRule, canonical_url, judge_urls

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "lo")]
DOCS = "doc_id long, text string, source string"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.05 else "") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1)
    texts = [base, base, base.replace("ban", "bin", 1), prose(2), "", None, "one", "é 漢字 <|endoftext|>\t x", prose(3, 9000)]
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i else None) for i, t in enumerate(texts)], DOCS)


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = ["".join(rng.choice(" \n\t abÉ'S.1<|漢́") for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer_path(name))
        for text, ids in zip(texts, TextEncoder(tokenizer_path(name)).encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_codes_give_single_ids_and_all():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 70_000, 2**32 - 1], 3000).astype("<u4")
    codes = Codes(encode_ids(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(codes))]
    assert len(Codes(encode_ids(ids[:0]))) == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    path, name = str(tmp_path / "files"), tokenizer_path("byte_bpe_50k.json")
    write_token_files(docs.withColumn("start", F.lit("x")), name, path)
    rows, start = read_token_files(spark, path).orderBy("doc_id").collect(), 0
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    for row, ids in zip(rows, TextEncoder(name).encode(texts), strict=True):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids) // 4 + 1, ids + b"\0" * 4)
        start += row.n_tokens


def test_packing_is_gapless_and_close_to_the_least(spark, docs):
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json"), 100)
    rows = pack_pieces(pieces, 100).collect()
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 100 and len(filled) <= sum(filled.values()) / 100 + 2
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(2).integers(1, 51, 400)
    bins, _ = best_fit_decreasing(lengths, 50)
    room, want = [], np.zeros(400, int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        at = next(k for k, r in enumerate(room) if r == min(fits)) if fits else len(room)
        room += [50] * (not fits)
        room[at] -= lengths[i]
        want[i] = at
    assert len(set(bins)) == len(set(want))


def test_mix_reaches_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    rows = [(i, "abc"[i % 3] if i % 7 else None, rng.choice([0, 3, 10, 40, None, 90])) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(sized)
    sources = mixed.groupBy("source", "target", "source_size").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert len(sources) == 4 and mixed.count() == 3000
    for r in sources:  # off by less than the longest document
        assert abs(r.taken - r.target) < 90 and r.target <= 3 * r.source_size
    assert abs(sum(r.target for r in sources) - sum(r.source_size for r in sources)) < 1
    assert {(r.doc_id, r.copies) for r in mixed.collect()} == {(r.doc_id, r.copies) for r in mix_sources(sized).collect()}
    assert mix_sources(sized.limit(0)).count() == 0


def test_mix_passes_over_a_huge_document(spark):
    rows = [(i, "a", 100) for i in range(1000)] + [(1000, "a", 100_000)] + [(2000 + i, "b", 100) for i in range(1000)]
    rows += [(None, "c", 70)] * 100 + [(3000, "c", 5000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weigh = lambda sources: sources.withColumn("weight", F.when(F.col("source") == "b", 2).otherwise(1))
    for seed in range(4):
        mixed = mix_sources(sized, weigh, seed=seed).groupBy("source", "target")
        for r in mixed.agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
            assert 0 <= r.target - r.taken < 100


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    sizes = [100] * 6000 + [3000] * 240
    sized = spark.createDataFrame([(i, "ab"[i % 2], n) for i, n in enumerate(sizes)], "doc_id long, source string, size long")
    weigh = lambda sources: sources.withColumn("weight", F.when(F.col("source") == "b", 3).otherwise(1))
    runs = 4
    taken = sum(np.array([r.copies for r in mix_sources(sized, weigh, seed=seed).orderBy("doc_id").collect()]) for seed in range(runs)) / runs
    # Half of source a is taken. Its long documents have fewer odds than the
    # others: 8 times the mean of 211.5 words over the class's 2,048.
    weight = 8 * 660_000 / 3120 / 2048
    odds = min(np.linspace(0.01, 20, 20_000), key=lambda x: abs(300 * x / (1 + x) + 360 * x * weight / (1 + x * weight) - 330))
    for long, want in ((False, odds / (1 + odds)), (True, odds * weight / (1 + odds * weight))):
        own = [taken[i] for i in range(0, len(sizes), 2) if (sizes[i] > 100) == long]
        assert abs(np.mean(own) - want) < 0.05
    assert want < odds / (1 + odds)


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for group in range(12):
        words = prose(group + 10, 80).split()
        for edit in range(random.Random(group).randint(1, 6)):
            words = [*words]
            words[edit * 7] = "edit" + str(edit)
            texts.append(" ".join(words))
    texts += ["", None, "one", "ONE", texts[0]]
    got = {r.doc_id: r for r in near_duplicate_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()}
    sets = [set(shingle_set(x, 3).tolist()) for x in texts]
    root = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if x in (root[i], root[j]) else x for x in root]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_repeated_lines_go_once(spark):
    line = "this exact long line stands in more than one document here"
    texts = [f"{line}\nshort", f"short\n{line}", line.replace("here", "hers") + "\nand a line that nothing else looks like, 42", None, "", line]
    rows = dedup_lines(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, line int"))
    assert [r.text for r in rows.orderBy("doc_id").collect()] == [texts[0], "", "and a line that nothing else looks like, 42", None, "", ""]


def test_finished_steps_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: disk.getAllFiles().size()
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    for step in (stage, stage_large):
        before = held()
        step(counted)
        until = time.time() + 10
        while held() > before and time.time() < until:  # deleted in the background
            time.sleep(0.1)
        assert held() <= before


def test_long_texts_go_to_python_a_few_at_a_time(spark):
    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), 50_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
    for step in (stage, stage_large):
        found = step(texts.mapInArrow(sizes, "rows long, bytes long"), TEXT_MB).collect()
        assert sum(r.rows for r in found) == 400
        assert max(r.bytes for r in found) < (TEXT_MB + 1) << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) == limit


def test_finished_tasks_keep_no_spare_memory():
    pool = pa.default_memory_pool()
    held = []

    def doubled(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(batch.column(0).to_pylist() * 2)], ["x"])

    class Pool:
        def release_unused(self):
            held.append(len(rows))
            pool.release_unused()

    rows = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pa, "default_memory_pool", Pool)
        for batch in releasing(doubled)(iter([pa.RecordBatch.from_pydict({"x": [i]}) for i in range(3)])):
            rows += batch.column(0).to_pylist()
    assert rows == [0, 0, 1, 1, 2, 2]
    assert held == [6]  # once, after the last row


def test_items_without_possible_partners_are_passed_over():
    sketches = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 400)
    # Under key 1 two near copies and a stranger, under key 2 strangers, under key 3 too many to hold against each other.
    rows = [(1, 30, sketches[0]), (1, 10, sketches[1]), (1, 20, sketches[0] ^ 5), (2, 10, sketches[2]), (2, 11, sketches[3])]
    rows += [(3, 1000 - i, x) for i, x in enumerate(sketches[:FEW + 1])]
    expected = [(1, 30, 20), (1, 20, 20)] + [(3, 1000 - i, 1000 - FEW) for i in range(FEW + 1)]
    for size in (1, 2, 7, 1000):
        batches = [pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows[i : i + size])], ["key", "item", "sketch"]) for i in range(0, len(rows), size)]
        found = [tuple(r.values()) for b in _possible_members(iter(batches), 0.5) for r in b.to_pylist()]
        assert found == expected


def test_shingles_of_many_lines_stay_apart():
    rng = random.Random(4)
    lines = ["".join(rng.choices("ab é漢", k=rng.choice([4, 5, 40, 3000]))) for _ in range(300)]
    for line, found in zip(lines, shingle_sets(lines), strict=True):
        assert found.tolist() == shingle_sets([line])[0].tolist()
        assert len(found) == len({line[i : i + 4] for i in range(len(line) - 3)})


def test_short_lines_go_only_if_equal(spark):
    texts = ["Home\n\nAbout us 1", "Home\n \n\nAbout us 2\nHome", "x", "\n \nx"]
    rows = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], " \n\nAbout us 2", "x", "\n "]


def test_lines_edited_in_the_middle_are_copies(spark):
    lines = ["Copyright 2021 Example Press. All rights reserved in all countries"]
    lines += ["".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in range(40, 101, 3)]
    edited = [x[: len(x) // 2] + "#" + x[len(x) // 2 + 1 :] for x in lines[1:]]
    texts = ["\n".join(lines), "\n".join([lines[0].replace("2021", "2022"), *edited])]
    rows = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], ""]


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (5, 5)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 0 for i in range(300)}, 900: 900, 901: 900}


def test_secrets_equal_plain_search(spark):
    # Credentials made up for the test.
    texts = ["api_key = 'abcd1234efgh' TOKEN:short", "é AKIA" + "Z9" * 8, "f" * 40 + " passwd=\"" + "a1" * 20, None, "", "ſecret=abcdefgh1"]
    got = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, got):
        want = [
            (m.start(), k, r.kind, m.end())
            for k, r in enumerate(CREDENTIALS)
            for m in re.finditer(r.pattern, text or "")
            if len(m[r.group]) >= r.least
        ]
        assert [tuple(x) for x in row.secrets] == sorted(want)
    assert required_strings(CREDENTIALS[1].pattern) == [{"akia"}] and required_strings(CREDENTIALS[2].pattern) == []


def test_languages_are_told_apart(spark):
    share = lambda seed, letters: " ".join("".join(random.Random(f"{seed}{i}").choices(letters, k=5)) for i in range(60))
    rows = [(i, share(i, "abcdeé" if i % 2 else "mnopqü"), "xy"[i % 2]) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(90, None, "x"), (91, "12 !", "x"), (92, "", None)], df.schema)
    found = identify_language(df.union(odd), learn_profiles(df.where("doc_id < 20"))).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 90 else r.lang) and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_language(df, learn_profiles(df.limit(0))).collect()} == {"und"}


def test_url_rules_and_list(spark):
    urls = ["http://A.Example.org/es/1", "https://www.bad.net/x/?utm_source=a#t", "bad.net/x", None, "http://good.net/x", "http://xorg/", "http://org?/es/"]
    listed = spark.createDataFrame([("http://bad.net/x",)], "url string").select(canonical_url(F.col("url")).alias("address"))
    rules = [HostRule("org", "/", "allow"), HostRule("example.org", "/es/", "block")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, listed).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("a.example.org", "/es/1", "example.org/es/")
    assert (rows[2].host, rows[3].path, rows[6].rule) == ("", "", None)


def test_measures_and_verdicts(spark):
    assert measure_text("a b c a b c\na b\n\na b")[:5] == (10, 10, 0, 1, 8)
    assert measure_text(None) == (0,) * 7
    texts = [prose(i) for i in range(200)] + [" ".join(x + "%%%" for x in prose(i).split()) for i in range(10)] + [None, ""]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if not r.good} == set(range(200, 210))


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.15, base[:5], np.zeros((1, 16))])
    labels = [int(i % 30 % 2) for i in range(len(rows))]
    data = [(i, [float(x) for x in v], k) for i, (v, k) in enumerate(zip(rows, labels))]
    data += [(900, None, 1), (901, [1.0] * 15 + [None], 1), (902, [float("nan")] * 16, 1), (903, data[0][1], None)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()}
    with np.errstate(invalid="ignore"):
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(near, False)
    assert len(got) == len(data)
    assert [got[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904))


def test_pipeline_stages_keep_columns(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
