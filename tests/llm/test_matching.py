"""Fingerprints, ranked search and token alignment against brute force."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fxpulse.llm.alignment import align_tokens, load_tokenizers, merge_ends
from fxpulse.llm.fingerprints import PrefixHashes, compare_with_next, likeness
from fxpulse.llm.ranked_search import _Search, rank_documents, terms_of
from fxpulse.llm.tokens import tokenizer_path

TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SYLLABLES = ["ba", "né", "tor", "li", "q", "漢", "ish", "Om"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    same = prose(1, 80)
    odd = ["", None, "x", "ab", "  two  spaces \n\n", "▁ marked", "<|endoftext|>", "\0\t\r", "THE the The"]
    return [same, same, *odd, prose(2, 5000), *[prose(i, i) for i in range(3, 60)]]


def frame(spark, texts):
    # A column that the operators also return must not disturb them.
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_chars string").repartition(5)


def test_common_extensions_equal_plain_comparison():
    rng = random.Random(5)
    for _ in range(60):
        a, b = ("".join(rng.choices("ab", k=rng.randint(1, 40))) * 3 for _ in range(2))
        x, y = PrefixHashes(a), PrefixHashes(b)
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        n = next((k for k, (p, q) in enumerate(zip(a[i:], b[j:])) if p != q), min(len(a) - i, len(b) - j))
        assert x.common_extension(i, y, j) == n and x.equal(i, y, j, n)


def test_fingerprints_of_whole_tables(spark, texts):
    rows = compare_with_next(frame(spark, texts)).orderBy("doc_id").collect()
    plain = [x or "" for x in texts]
    for row, text, following in zip(rows, plain, [*plain[1:], plain[0]], strict=True):
        q = len(text) // 4
        edited = text[: len(text) - q] + following[:q]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert row.near_next == likeness(row.fingerprint, PrefixHashes(following).fingerprint())
        at = row.edited_from
        assert edited[:at] == text[:at] and (text == edited or edited[at : at + 1] != text[at : at + 1])
    assert rows[0].near_next == 1 and 0.5 < np.mean([r.near_edited for r in rows if r.n_chars > 200]) < 0.95
    assert compare_with_next(frame(spark, texts).limit(0)).count() == 0


def test_fingerprints_without_ids(spark):
    rows = compare_with_next(spark.createDataFrame([(None, "abcd" * 9), (1, "b" * 40), (1, "a" * 40)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 36), (1, 40), (1, 40)]


def ranked(docs, items, best):
    """Every score by plain counting."""
    counts = {i: Counter(terms_of(t)) for i, t in docs}
    full = [c for c in counts.values() if c]
    held = Counter(t for c in full for t in c)
    total = sum(c.total() for c in full)
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 25 + 75 * c.total() * len(full) // max(total, 1)
            weigh = lambda t: math.floor(1000 * math.log((2 * len(full) + 2) / (2 * held[t] + 1)))
            score = sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if t in c)
            scores += [(-score, doc_id)] if score > 0 else []
        yield from ((item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best]))


def test_rankings_equal_brute_force(spark, texts, monkeypatch):
    items = [(i, prose(i + 30, 12)) for i in range(40)] + [(90, None), (91, ""), (92, "absent"), (93, "the THE ba")]
    want = sorted(ranked(list(enumerate(texts)), items, 4))
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert sorted(map(tuple, rank_documents(frame(spark, texts), asked, 4).collect())) == want
    monkeypatch.setattr("fxpulse.llm.ranked_search.MOST_TERMS", 150)  # several lots
    assert sorted(map(tuple, rank_documents(frame(spark, texts), asked, 4).collect())) == want
    assert rank_documents(frame(spark, texts), asked.limit(0)).count() == 0
    assert rank_documents(frame(spark, texts).limit(0), asked).count() == 0


def test_search_leaves_out_pairs_without_loss():
    rng = np.random.default_rng(1)
    items = (rng.random((50, 40)) < 0.1) * rng.integers(1, 9, (50, 40)).astype(float)
    documents = (rng.random((3000, 40)) < 0.1) * rng.integers(1, 99, (3000, 40)).astype(float)
    search, tried = _Search(items, 5), 0
    for at in range(0, 3000, 500):
        tried += search._pairs(documents[at : at + 500])[0].sum()
        search.add(np.arange(at, at + 500), documents[at : at + 500])
    scores = (items @ documents.T).astype(int)
    for item, (found, ids) in enumerate(search.found):
        best = [x for x in np.lexsort([np.arange(3000), -scores[item]])[:5] if scores[item, x] > 0]
        assert ids.tolist() == best and found.tolist() == scores[item, best].tolist()
    assert tried < 0.5 * (scores > 0).sum()


def test_merging_finds_all_overlaps():
    rng = random.Random(2)
    for _ in range(60):
        size = rng.randint(1, 500)
        a, b = (np.array([*sorted(rng.sample(range(1, size + 1), rng.randint(1, size))), size + 1]) for _ in range(2))
        starts_a, starts_b = [0, *a], [0, *b]
        want = [
            (i, j, a[i] == b[j])
            for i in range(len(a))
            for j in range(len(b))
            if max(starts_a[i], starts_b[j]) < min(a[i], b[j])
        ]
        assert list(zip(*(x.tolist() for x in merge_ends(a, b)))) == want


def aligned(texts):
    """Links and groups by stepping through one token after the other."""
    encoders, found, counts = load_tokenizers(*map(tokenizer_path, TOKENIZERS)), {}, Counter()
    for doc_id, text in enumerate(texts):
        spaced = " " + (text or "")
        a, b = encoders.encode_a([spaced])[0], encoders.encode_b([text or ""])[0]
        if not text or any(b"".join(map(side.__getitem__, x)) != spaced.encode() for side, x in ((encoders.bytes_a, a), (encoders.bytes_b, b))):
            continue
        owners = [np.repeat(np.arange(len(x)), [len(side[i]) for i in x]) for side, x in ((encoders.bytes_a, a), (encoders.bytes_b, b))]
        links = sorted(set(zip(*(x.tolist() for x in owners))))
        groups, last = [], None
        for i, j in links:
            if last is None or (i != last[0] and j != last[1]):
                groups.append(({}, {}))
            groups[-1][0][i] = groups[-1][1][j] = True
            last = i, j
        texts_of = [",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups]
        found[doc_id] = len(a), len(b), len(groups), [(a[i], b[j]) for i, j in links], hashlib.sha256(";".join(texts_of).encode()).hexdigest()
        counts.update(found[doc_id][3])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for doc_id in range(len(texts)):
        n_a, n_b, n_groups, links, digest = found.get(doc_id, (0, 0, 0, [], ""))
        best = sum(counts[x] == most[x[1]] for x in links)
        yield doc_id, n_a, n_b, n_groups, len(links), best, sum(counts[x] for x in links), digest


@pytest.mark.parametrize("frequent", [1_000_000, 40, 0])
def test_alignment_equals_plain_stepping(spark, texts, frequent):
    got = align_tokens(frame(spark, texts), *map(tokenizer_path, TOKENIZERS), frequent_pairs=frequent).collect()
    assert sorted(map(tuple, got)) == list(aligned(texts))


def test_alignment_of_nothing(spark, texts):
    assert align_tokens(frame(spark, texts).limit(0), *map(tokenizer_path, TOKENIZERS)).count() == 0


def test_byte_level_ids_are_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path(TOKENIZERS[0]))
    plain.encode_special_tokens = True
    rng = random.Random(3)
    lines = [" " + "".join(rng.choices(" \n\taé'S.1½Ⅷ<|漢́ \r", k=20)) for _ in range(2000)]
    lines += [" x".join(chr(c) for c in range(i, i + 90)) for i in range(0, 0xD000, 90)]
    assert load_tokenizers(*map(tokenizer_path, TOKENIZERS)).encode_a(lines) == [plain.encode(x, add_special_tokens=False).ids for x in lines]
