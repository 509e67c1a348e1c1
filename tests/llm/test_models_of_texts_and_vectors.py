"""Text likelihoods, whitening and hard negatives against plain computations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordgap.llm import jaccard
from ordgap.llm.hard_negatives import hilbert_index, inner_products, mine_hard_negatives, needed_blocks
from ordgap.llm.subword_lattice import BYTE, Lattice, piece_probabilities, text_likelihoods
from ordgap.llm.unigram_counts import MARK
from ordgap.llm.whitening import whiten

PIECES = {MARK: -2.0, MARK + "a": -3.0, "a": -2.5, "b": -3.5, "ab": -2.0, "ba": -4.0, "aba": -5.0}


def _all_segmentations(text, pieces):
    if not text:
        return 1.0
    total = sum(math.exp(w) * _all_segmentations(text[len(p):], pieces) for p, w in pieces.items() if p != BYTE and text.startswith(p))
    if text[0] not in pieces:
        total += math.exp(pieces[BYTE] * len(text[0].encode())) * _all_segmentations(text[1:], pieces)
    return total


def test_lattice_sums_all_segmentations():
    pieces = piece_probabilities(PIECES)
    assert sum(math.exp(w) * (256 if p == BYTE else 1) for p, w in pieces.items()) == pytest.approx(1)
    lattice = Lattice(pieces)
    for word in ["a", "ab", "abab", "babaab", "é", "aéb", "日本", *map("".join, itertools.product("abé", repeat=4))]:
        want = _all_segmentations(MARK + word, pieces)
        assert lattice.log_probability(word) == pytest.approx(math.log(want))
    long = lattice.log_probability("ab" * 5000)
    assert math.isfinite(long) and long < -5000


def test_expected_pieces_cover_the_word():
    lattice, counts = Lattice(piece_probabilities(PIECES)), Counter()
    lattice.add_expected("abaab", counts)
    assert sum(n * len(p) for p, n in counts.items()) == pytest.approx(len(MARK + "abaab"))


def test_text_likelihoods(spark, documents):
    def learned(doc_id):
        return doc_id is not None and doc_id % 3 != 0

    docs = spark.createDataFrame([(d, t, "x") for d, t, *_ in documents], "doc_id long, text string, word string")
    found = text_likelihoods(docs.repartition(3), F.col("doc_id") % 3 != 0, PIECES).collect()
    words = [(r[0], "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r[1] or "").encode().split() + [b" "]) for r in documents]
    counts = Counter(w for d, text in words if learned(d) for w in text)
    n, v = sum(counts.values()), len(counts)
    want = Counter((d, len(t), sum(counts[w] > 0 for w in t), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), 5))
                   for d, t in words)
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in found) == want
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in found)


def test_word_probabilities_sum_to_at_most_one(spark):
    """Over an alphabet of two letters, all words up to six letters and the end share the mass."""
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)]
    docs = spark.createDataFrame([(0, "a ab ab ba b"), (0, "ab a"), *((1, w) for w in words), (2, "")], "doc_id long, text string")
    found = text_likelihoods(docs, F.col("doc_id") == 0, PIECES).where("doc_id > 0").collect()
    end = next(r["score"] for r in found if r["doc_id"] == 2)
    mass = sum(10 ** (r["score"] - end) for r in found if r["doc_id"] == 1) + 10 ** end
    assert 0.7 < mass <= 1


def test_likelihoods_without_training_texts_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in text_likelihoods(docs, F.lit(False), PIECES).collect()}
    assert found[1]["train_tokens"] == 0 and found[1]["base_score"] == 0 and found[None]["n_tokens"] == 1
    spelled = Lattice(piece_probabilities(PIECES)).log_probability("ab") / math.log(10)
    assert found[1]["score"] == pytest.approx(spelled + 2 * math.log10(0.5), rel=1e-6)
    assert text_likelihoods(docs.where("false"), F.lit(True), PIECES).count() == 0


def _whitened(x, components):
    u = np.unique(x, axis=0)
    centred = u - u.sum(0) / len(u)
    e, w = np.linalg.eigh(centred.T @ centred / len(u))
    kept = [i for i in np.argsort(-e) if e[i] > 1e-9 * e.max()][:components]
    return (x - u.sum(0) / len(u)) @ w[:, kept] / np.sqrt(e[kept]), e[kept] / e.sum(), ((len(u) * x - u.sum(0)) ** 2).sum(1)


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(400, 6)) * [900, 300, 90, 30, 9, 3]).astype(int) + 1_000_000
    x[:, 3] = 1_000_000  # no variance
    x[:, 5] = x[:, 4] + 7  # no variance of its own
    x[300:] = x[:100]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(-1, None, "clash"), (-2, [], None)]
    short = [(1000 + i, [i % 3, 5], None) for i in range(6)]
    found = whiten(spark.createDataFrame(rows + short, "row long, x array<long>, label string").repartition(5), components=16).collect()
    assert len(found) == 406
    want, share, deviation = _whitened(x, 16)
    own = sorted((r for r in found if r["row"] < 1000), key=lambda r: r["row"])
    got = np.array([r["whitened"] for r in own])
    assert got.shape == want.shape == (400, 4)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8) and np.allclose(own[0]["explained"], share, rtol=1e-9)
    assert [r["deviation"] for r in own] == deviation.tolist() and own[0]["n"] == 300 and own[0]["identity_error"] < 1e-9
    assert {len(r["whitened"]) for r in found if r["row"] >= 1000} == {1}


def test_whitening_of_nothing_and_of_one_vector(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, x array<long>")
    assert [(r["n"], r["deviation"], r["whitened"]) for r in whiten(rows, 4).collect()] == [(1, 0, [])] * 2
    assert whiten(rows.where("false"), 4).collect() == []


def test_hilbert_curve_steps_to_a_neighbour():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(hilbert_index(cells, 3))]
    assert sorted(hilbert_index(cells, 3)) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_zone_maps_leave_out_only_blocks_without_a_wanted_score():
    rng = np.random.default_rng(2)
    blocks = [rng.integers(-50, 50, 4) * 20 + rng.integers(-9, 9, (30, 4)) for _ in range(40)]
    anchors = rng.integers(-900, 900, (20, 4))
    low = rng.integers(-10**6, 10**6, (20, 2))
    high = low + rng.integers(-10, 10**5, (20, 2))
    needed = needed_blocks(anchors, low, high, *(np.stack([f(b, axis=0) for b in blocks]) for f in (np.min, np.max)))
    for (a, anchor), (b, block) in itertools.product(enumerate(anchors), enumerate(blocks)):
        scores = inner_products(anchor[None], block)[0]
        if any(((scores >= s) & (scores <= e)).any() for s, e in zip(low[a], high[a])):
            assert needed[a, b]
    assert needed.mean() < 0.7


def _mined(rows, anchors):
    """Plain search over all rows."""
    out = []
    for a, label, x in rows:
        if a in anchors:
            scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a)
            for s, p, _ in [r for r in scored if r[2] == label][:5]:
                hard = [(i, -t) for t, i, other in scored if other != label and -80 * s <= -100 * t <= -100 * s][:5]
                out += [(a, p, n, i, -s, t) for n, (i, t) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_search_of_all_rows(spark):
    rng = np.random.default_rng(9)
    centres = rng.integers(-300, 300, (12, 5))
    x = centres[rng.integers(0, 12, 9000)] + rng.integers(-20, 20, (9000, 5))
    x[:3000] = x[0]  # many equal vectors, so scores tie over more than one block
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(x)]
    anchors = set(range(0, 9000, 450)) | {4}
    odd = [(None, 1, [1, 2, 3, 4, 5]), (9001, None, [1, 2, 3, 4, 5]), (9002, 1, None), (9003, 1, [None, 2, 3, 4, 5]), (9004, 2, []),
           (9005, 1, [2**40, 0, 0, 0, 0]), rows[5], rows[5]]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], "id long, label int, x array<long>, home string")
    found = mine_hard_negatives(frame.repartition(6), F.col("id").isin(*anchors, 9001, 9002))
    assert sorted(map(tuple, found.collect())) == _mined(rows, anchors)
    assert mine_hard_negatives(frame.where("id is null"), F.lit(True)).count() == 0


def test_large_scores_stay_exact():
    a, b = np.array([[2**30, 1]]), np.array([[2**30, 1], [2**30, 2]])
    assert inner_products(a, b).tolist() == [[2**60 + 1, 2**60 + 2]]


def test_no_pair_of_documents_is_compared_twice(spark, monkeypatch):
    rng = random.Random(8)
    shared = [f"s{i}" for i in range(40)]
    texts = [" ".join(shared[:rng.choice([14, 30])] + [f"w{d}x{i}" for i in range(rng.choice([3, 10, 30]))]) for d in range(60)]
    compared = []

    def linking(pairs, *rest):
        compared.extend(tuple(sorted((r["a"], r["b"]))) for r in pairs.collect())
        return original(pairs, *rest)

    original = jaccard._linking
    monkeypatch.setattr(jaccard, "_linking", linking)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert jaccard.near_duplicate_groups(docs).count() == 60
    assert compared and len(set(compared)) == len(compared)
