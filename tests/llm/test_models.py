"""Vector searches against brute force, and the toxicity model on made-up labelled texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pulseboard.llm import recurrent, toxicity
from pulseboard.llm.neighbours import nearest_vectors
from pulseboard.llm.toxicity import fit_toxicity, score_texts, score_toxicity
from pulseboard.llm.vector_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.06 * (i % 3)).tolist() for i in range(300)]
    rows = [(i * 5, v, i % 2 if i % 7 else None) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0], vectors[1], vectors[1]]
    return rows + [(2000 + 50 * i, v, 1) for i, v in enumerate(odd)]


def sound(v) -> bool:
    return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)


def cosine(a, b) -> float:
    a, b = np.asarray(a, dtype=np.float32).astype(float), np.asarray(b, dtype=np.float32).astype(float)
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def test_near_vectors_match_all_pairs(spark):
    rows = made_up_vectors()
    good = [r for r in rows if sound(r[1]) and r[2] is not None]
    links = [(a[0], b[0]) for a in good for b in good if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.98]
    component = {r[0]: r[0] for r in rows}
    for _ in rows:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    df = spark.createDataFrame(rows, SCHEMA)
    for options in ({}, {"vectors_per_pivot": 20, "block": 20}, {"vectors_per_pivot": 3}):
        got = {r.vec_id: r for r in near_vectors(df, **options).collect()}
        assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {
            i: (sum(a == i for a, _ in links), c) for i, c in component.items()
        }
    assert near_vectors(df.limit(0)).count() == 0


def test_nearest_vectors_match_all_pairs(spark):
    rows = [r for r in made_up_vectors()]
    df = spark.createDataFrame(rows, SCHEMA)
    got: dict[int, list] = {}
    for r in nearest_vectors(df, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 10)))
    good = [r for r in rows if sound(r[1])]
    for query in (r for r in good if r[0] % 50 == 0):
        near = sorted((-round(cosine(query[1], r[1]), 10), r[0]) for r in good if r[0] != query[0] and len(r[1]) == len(query[1]))[:5]
        assert got[query[0]] == [(i, -s) for s, i in near]
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, labels = rng.normal(size=(6, 5, 3)), np.array([1, 0, 1, 0, 1.0])
    mask = (np.arange(6)[:, None] < np.array([6, 3, 1, 0, 5])).astype(float)
    w = {k: v.astype(float) + 0.1 * rng.normal(size=v.shape) for k, v in recurrent.new_weights(3).items()}

    def loss() -> float:
        logits = recurrent.forward(x, mask, w)[0]
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    grad, d_x = recurrent.gradients(x, mask, labels, w)
    for name, value in {**w, "x": x}.items():
        at = tuple(rng.integers(0, n) for n in value.shape)
        old = value[at]
        value[at] = old + 1e-5
        high = loss()
        value[at] = old - 1e-5
        low = loss()
        value[at] = old
        assert abs((high - low) / 2e-5 - (d_x if name == "x" else grad[name])[at]) < 1e-6


def test_toxicity_on_held_out_texts(spark):
    """Labels follow two invented words; texts and labels are made up for the test."""
    rng = random.Random(5)
    rows = []
    for i in range(500):
        words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(rng.randrange(10, 150))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["zzyx", "qwvvk"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    scored = score_toxicity(df, model).filter("doc_id % 5 = 0").collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in scored]) > 0.9
    odd = score_texts(pa.array([None, "", "a", "zzyx " * 5000]), model)
    assert ((odd >= 0) & (odd <= 1)).all() and odd[3] > 0.5 > odd[0]
    assert fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic").limit(0)) is None


def test_fitting_keeps_no_numbers_of_every_word(monkeypatch):
    """Ten times longer texts must not take more memory than their windows; the texts are made up for the test."""
    monkeypatch.setattr(toxicity, "TRAINING_STEPS", 1)
    monkeypatch.setattr(toxicity, "CLEAN_WINDOWS", 200)
    rng, peaks = random.Random(5), []
    vocabulary = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(500)]
    for n_words in (5_000, 50_000):
        texts = pa.array([" ".join(rng.choices(vocabulary, k=n_words)) for _ in range(40)])
        tracemalloc.start()
        toxicity.fit(texts, np.arange(40) // 2 % 2)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] - peaks[0] < 10 * 40 * 45_000


def test_repeated_queries_keep_different_neighbours(spark):
    rows = [(0, [1.0, 0.0], 0)] * 3 + [(i, [1.0, i / 10], 0) for i in range(1, 8)] + [(2, [1.0, 0.2], 0)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, k=5).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, i) for i in range(1, 6)]
