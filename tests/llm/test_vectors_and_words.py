"""Whitening, spelling variants and fingerprints against plain versions, on rows invented for the tests."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from packline.llm import fingerprints, spelling, whitening
from packline.llm.qd_values import leading_directions


@pytest.mark.parametrize("name", ["plain", "equal values", "nearly equal values", "small values", "low rank", "none"])
def test_directions_equal_a_dense_solution(name):
    pick = np.random.default_rng(3)
    turn = np.linalg.qr(pick.normal(size=(24, 24)))[0]
    matrix = {
        "plain": pick.normal(size=(24, 24)),
        "equal values": np.diag(np.r_[[5.0] * 6, [2.0] * 18]) @ turn,
        "nearly equal values": np.diag(np.r_[5 + 1e-8 * np.arange(6), np.linspace(1, 2, 18)]) @ turn,
        "small values": np.diag(np.logspace(0, -10, 24)) @ turn,
        "low rank": np.outer(pick.normal(size=24), np.arange(24.0)),
        "none": np.zeros((24, 24)),
    }[name]
    values, vectors = leading_directions(matrix, 24)
    exact = np.linalg.svd(matrix)[1] ** 2
    assert len(values) == {"low rank": 1, "none": 0}.get(name, 24)
    assert np.allclose(values, exact[:len(values)], rtol=1e-9, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-12 * max(1, exact[0]))


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns({"part": F.lit("x"), "n": F.lit(9)})


def test_whitening_far_from_zero(spark):
    pick = random.Random(4)
    points = [[10**6 + pick.randint(-20, 20) * (k + 1) for k in range(5)] for _ in range(300)]
    rows = [(k, p) for k, p in enumerate(points + points[:1] * 200)]
    odd = [(900, None), (901, [1, None, 3, 4, 5]), (902, [1, 2]), (903, []), (None, points[5])]
    settings = whitening.Whitening(components=3, block=40, factors=2)
    got = whitening.whiten(_vectors(spark, rows + odd).repartition(7), settings).toPandas()
    x, fit = np.array([p for _, p in rows]), np.unique(points, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    assert set(got["n"]) == {n} and len(got) == 3 * (len(rows) + 1) and got["identity_error"].max() < 1e-9
    named = got[got["vec_id"].notna()].sort_values(["vec_id", "component"])
    assert (named["deviation"].to_numpy()[::3] == ((n * x - total) ** 2).sum(axis=1)).all()
    values, vectors = np.linalg.eigh(np.cov((fit - fit.mean(axis=0)).T, bias=True))
    plain = (x - total / n) @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    white = named["whitened"].to_numpy().reshape(-1, 3)
    assert np.allclose(white * np.sign((white * plain).sum(axis=0)), plain, atol=1e-8)
    assert np.allclose(named["explained"][:3], (values / values.sum())[:1:-1])


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [7, 7]), (2, [7, 7])], [(1, [])]):
        assert whitening.whiten(_vectors(spark, rows)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    got = whitening.whiten(_vectors(spark, [(1, [0, 0]), (2, [2**40, 1])])).collect()
    assert [r["deviation"] for r in got] == [None, None]


def test_finite_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, [float("nan")]), (4, [float("-inf")]), (5, None)]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>")
    assert [r[0] for r in whitening.finite_vectors(frame, "v").collect()] == [1]


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("filter_bytes", [64 << 20, 8])
def test_spelling_variants_equal_all_comparisons(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "PIECE", 50)
    pick, texts = random.Random(5), []
    for stem in ("aabbaa", "señora", "harvest", "Éclair", "crate"):
        for _ in range(12):
            word = list(stem)
            if pick.random() < 0.7:
                word[pick.randrange(len(word))] = pick.choice(["", "a", "é", "bb", "z"])
            texts += ["-".join(["".join(word)] * pick.choice([1, 4, 5, 30, 200]))]
    texts += [None, "", "x" * 200, texts[0], texts[1].upper()]
    counts = collections.Counter()
    for text in texts:
        for word in "".join(c.lower() if c.isascii() else c for c in text or "").split("-"):
            counts[word] += len(word) >= 6
    words = {w: n for w, n in counts.items() if n >= 5}
    form, expected = {}, {}
    for word, n in words.items():
        near = sorted((o for o in words if _near(word, o)), key=lambda o: (-words[o], o))
        form[word] = near[0] if near and words[near[0]] >= 5 * n else None
        expected[word] = (form[word], n, len(near), words.get(form[word]))
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = {r["word"]: r for r in spelling.spelling_variants(docs, spelling.Spelling(filter_bytes=filter_bytes)).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == expected
    assert any(form.values())
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert got[word]["root"] == root
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def _plain_marks(text, gram, window):
    gram = min(gram, len(text))
    hashes = [int(fingerprints.gram_hashes(np.array([ord(c) for c in text[k:k + gram]], np.uint32), gram)[0])
              for k in range(len(text) - gram + 1)] if text else []
    window = min(window, len(hashes))
    kept = {min(range(k, k + window), key=lambda j: (hashes[j], -j)) for k in range(len(hashes) - window + 1)} if hashes else set()
    return [(k, hashes[k]) for k in sorted(kept)]


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_marks_equal_a_plain_selection(monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    for n in (0, 1, 7, 8, 20, 21, 400):
        text = "".join(random.Random(n).choices("ab é日", k=n)) + "a" * (n // 4)
        positions, hashes = fingerprints.winnow(text, fingerprints.Winnowing(8, 13))
        assert list(zip(positions.tolist(), hashes.tolist())) == _plain_marks(text, 8, 13)


def test_shared_passages_share_a_mark():
    pick, settings = random.Random(6), fingerprints.Winnowing()
    text = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    for _ in range(50):
        shared = text(settings.gram + settings.window - 1)
        one, two = (set(fingerprints.winnow(text(90) + shared + text(70))[1].tolist()) for _ in range(2))
        assert one & two


def test_document_fingerprints(spark):
    long = "ñu " * 700_000
    rows = [(1, "one text of some length that repeats"), (1, "one text of some length that repeats"), (None, None), (3, ""), (4, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"code": F.lit(1), "positions": F.lit(2)})
    got = fingerprints.document_fingerprints(docs).collect()
    assert sorted(r["n_chars"] for r in got) == [0, 0, 36, 36, 2_100_000]
    by_length = collections.defaultdict(set)
    for r in got:
        by_length[r["n_chars"]].add(r["fingerprint"])
        assert len(r["fingerprint"]) == 8 * len(r["positions"])
    assert all(len(codes) == 1 for codes in by_length.values()) and by_length[0] == {""}
    assert fingerprints.document_fingerprints(docs.where("false")).count() == 0
    pairs = spark.createDataFrame([("", ""), ("", "0000000a"), ("0000000a" * 3, "0000000a0000000b")], "a string, b string")
    assert [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 0.25]
