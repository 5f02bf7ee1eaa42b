"""Token counts, spellings and whitened vectors against plain versions of what they compute."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import spelling, token_counts, whitening


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.mark.parametrize("known", [None, {}, {"a": 1, "word": 1}])
def test_tokens_as_the_tokenizer_counts_them(spark, tokenizer, known):
    from tokenizers import Tokenizer

    # Made-up texts; one has characters that are newer than most tables of letters.
    texts = [None, "", " ", "it's  a\n\n test  ", "Ünïcode 中文 123abc", "!՘a \U0001e6c0x ", "a <|endoftext|>  b<|endoftext|>", "x" * 20_000,
             "word " * 5_000, "don't", "don't", "‘quoted’ — text 🙂🙂"]
    rows = [(k if k % 5 else None, text, k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    encode = Tokenizer.from_file(tokenizer).encode
    expected = Counter((k, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for k, t, _ in rows)
    found = token_counts.count_tokens(docs, token_counts.load_tokenizer(tokenizer), known)
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert token_counts.count_tokens(docs.where("false"), token_counts.load_tokenizer(tokenizer)).collect() == []


def edits(word, letters):
    for k in range(len(word) + 1):
        yield word[:k] + word[k + 1 :]
        for c in letters:
            yield word[:k] + c + word[k:]
            yield word[:k] + c + word[k + 1 :]


def test_spellings_match_brute_force(spark):
    r = random.Random(1)
    letters = "abcdé"
    base = ["".join(r.choice(letters) for _ in range(r.randint(5, 8))) for _ in range(60)] + ["é" * 3000]
    counts = Counter()
    for word in base:
        counts[word] += r.choice([1, 3, 40, 200])
        for other in r.sample(sorted(set(edits(word[:9], letters))), 6):
            counts[other] += r.choice([2, 3, 6, 50])
    counts["é" * 2999] += 4
    texts = [" ".join([word] * n) for word, n in counts.items()]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([None, "", "12 !", *texts])], "doc_id long, text string")
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: {o for o in set(edits(w, letters)) if o in kept and o != w} for w in kept if len(w) < 100}
    near |= {"é" * 3000: {"é" * 2999} & set(kept), "é" * 2999: {"é" * 3000} & set(kept)}
    forms = {w: min(near[w], key=lambda o: (-kept[o], o), default=None) for w in kept if w in near}
    forms = {w: o for w, o in forms.items() if o and kept[o] >= 2 * kept[w]}
    expected = set()
    for w, n in kept.items():
        root = w
        while root in forms:
            root = forms[root]
        expected.add((w, forms.get(w), root, n, len(near[w]), kept.get(forms.get(w))))
    for symbols in (2, None):
        found = spelling.group_spellings(spelling.count_words(spelling.words_of(docs)), symbols=symbols)
        assert {tuple(row) for row in found.collect()} == expected
    assert spelling.group_spellings(spelling.count_words(spelling.words_of(docs.where("false")))).collect() == []


@pytest.mark.parametrize("values", [[3.0], [5.0, 5.0, 1.0], [9.0, 4.0, 4.0, 1e-9, 0.0], list(np.logspace(3, -3, 40))])
def test_components_are_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.components(matrix)
    assert np.allclose(found, values, atol=1e-13 * max(values) * len(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors_match_a_plain_version(spark):
    r = np.random.default_rng(4)
    rows = [(int(k), v.tolist()) for k, v in enumerate(r.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0])]
    odd = [(900, None), (901, []), (902, [float("nan")] * 6), (903, [1.0, None] * 3), (904, [1.0])]
    vectors = spark.createDataFrame([(k, v, 0.5) for k, v in rows * 2 + odd], "vec_id long, embedding array<double>, whitened double")
    found = whitening.whiten(vectors, count=16).collect()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 600 * 5 and {row["n"] for row in found} == {300} and found[0]["identity_error"] < 1e-9
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for row in found:
        k = -row["component"]
        plain = (x[row["vec_id"]] - x.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        assert abs(abs(plain) - abs(row["whitened"])) < 1e-7 and row["deviation"] == deviation[row["vec_id"]]
        assert abs(row["explained"] - values[k] / values.sum()) < 1e-9
    assert whitening.whiten(vectors.where("vec_id >= 900")).collect() == []
    assert whitening.whiten(vectors.where("vec_id = 5")).collect() == []


def test_the_vocabulary_is_never_broadcast(spark):
    words = spark.createDataFrame([("engine", 9), ("engin", 3), ("enginee", 3), ("tyres", 4)], "word string, n long")
    found = spelling.group_spellings(words)
    assert "Broadcast" not in found._jdf.queryExecution().toString()
    assert "Broadcast" not in spelling.near_words(words)._jdf.queryExecution().toString()
    assert {r["word"]: r["root"] for r in found.collect()} == {w: "engine" if w != "tyres" else w for w in ("engine", "engin", "enginee", "tyres")}
