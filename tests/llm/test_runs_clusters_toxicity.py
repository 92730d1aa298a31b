"""Periodic runs, clusters and toxicity against plain computations over small made-up tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiostat.llm import clustering, periodic_runs, toxicity


def plain_runs(words: list) -> dict[tuple[int, int], int]:
    """Runs found by comparing each word with the one a period later, for every period."""
    runs, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                runs.setdefault((start, i + period), period)
            i += 1
    return runs


@pytest.fixture(scope="module")
def texts():
    """Random words from vocabularies of several sizes, with planted repetitions."""
    rng = np.random.default_rng(4)
    made = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a b c d e f g h " * 3, "é ö " * 30 + "x", "\ty z\r" * 9000]
    for i in range(400):
        words = rng.integers(0, [1, 2, 3, 60][i % 4], int(rng.choice([20, 30, 90, 400]))).tolist()
        for _ in range(i % 3):
            start, period = int(rng.integers(len(words) - 5)), int(rng.integers(1, len(words) // 3))
            for j in range(start + period, int(rng.integers(start, len(words))) if i % 2 else len(words)):
                words[j] = words[j - period]
        made.append("  ".join(f"w{w}" for w in words))
    return made


def test_runs_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, "extra", t) for i, t in enumerate(texts)] + [(None, "extra", texts[5])], "doc_id long, runs string, text string")
    found = periodic_runs.periodic_runs(docs)
    rows, total = found.collect(), 0
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = (texts[5 if r.doc_id is None else r.doc_id] or "").split()
        expected = plain_runs(words) if len(words) < 1000 else {(0, len(words)): 2}
        assert [tuple(x) for x in r.runs] == [(s, e - s, p) for s, e, p in sorted((s, e, p) for (s, e), p in expected.items())]
        dropped = {i for (s, e), p in expected.items() for i in range(s + p, e)}
        assert (r.n_words, r.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))
        total += len(expected)
    assert total > 100
    best = {r.doc_id: (r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.run_digests(found).collect()}
    for r in rows:
        runs = [tuple(x) for x in r.runs]
        top = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert best[r.doc_id] == ((*top, 1000 * top[1] // top[2]) if top else (None,) * 4)
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(docs.where("false"))).count() == 0


def test_long_blocks_are_found_by_their_beginning(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LONGEST_PATTERN", 16)
    rng = np.random.default_rng(6)
    words = np.concatenate([rng.integers(1, 90, 300), np.tile(rng.integers(1, 90, 150), 4)[:500]])
    assert periodic_runs.find_runs(words, np.array([0, len(words)]), periodic_runs.Convolver())[0] == plain_runs(words.tolist())


def test_words_that_only_seem_to_repeat():
    """The squared differences of these two blocks add up to the prime, so the convolution gives 0 for them."""
    differences = [2709, 36, 7, 2, 1, 1, 1, 0]
    assert sum(d * d for d in differences) == periodic_runs.PRIME
    words = np.array([*range(10, 18), *(i + d for i, d in enumerate(differences, 10)), *range(90, 120)])
    assert periodic_runs.find_runs(words, np.array([0, len(words)]), periodic_runs.Convolver()) == [{}]


def test_the_tree_finds_the_nearest_point():
    rng = np.random.default_rng(7)
    for k, spread in ((1, 5), (8, 2), (200, 3), (200, 1000)):
        points, vectors = rng.integers(-spread, spread, (k, 3)), rng.integers(-spread, spread, (500, 3))
        squared = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
        number, distance = clustering.nearest(vectors, clustering.vantage_tree(points))
        assert (number == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = [rng.normal(size=4).round(2).tolist() for _ in range(200)]
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4]
    made = [*enumerate(vectors), (3, vectors[3]), (None, vectors[4]), *((900 + i, v) for i, v in enumerate(odd))]
    table = spark.createDataFrame([(i, "extra", v) for i, v in made], "vec_id long, cluster string, embedding array<double>")
    found = clustering.clustered(table, k=5, rounds=4, dims=4)
    grid = np.floor(1024 * np.array([v for i, v in made if v in vectors])).astype(int)
    ids = [i for i, v in made if v in vectors]
    hashes = {r[0]: r[1] for r in table.select("vec_id", F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)).collect()}
    centroids = grid[sorted(range(len(ids)), key=lambda j: (ids[j] is None, hashes[ids[j]] or "", grid[j].tolist()))[:5]]
    for step in range(5):
        squared = ((grid[:, None] - centroids[None]) ** 2).sum(axis=2)
        number = squared.argmin(axis=1)
        if step < 4:
            centroids = np.array([grid[number == c].sum(axis=0) // (number == c).sum() if (number == c).any() else centroids[c] for c in range(5)])
    rows = found.collect()
    least = squared.min(axis=1)
    expected = [(i, c, d, least[number == c].sum(), least.sum(), tuple(centroids[c])) for i, c, d in zip(ids, number, least, strict=True)]
    assert Counter((*r[:5], tuple(r.centroid)) for r in rows) == Counter(expected)
    assert clustering.clustered(table.where("false")).count() == 0


def test_toxicity_of_held_out_documents(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet").where("toxic is not null")
    scores = toxicity.toxicity_scores(spark, source).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scores.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts[1, 0]) and counts[0, 1] < 0.02 * (counts[0, 0] + counts[0, 1])


def test_toxicity_of_odd_texts(spark):
    # Made up, with names of columns that the operator uses itself.
    texts = [None, "", " ", "!!! ???", "fool", "Fools, fool!", "kind words " * 9000]
    docs = spark.createDataFrame([(i % 40, texts[i % 7], i) for i in range(80)], "doc_id long, text string, place int")
    labels = spark.createDataFrame([(i, int("fool" in (texts[i % 7] or "").lower())) for i in range(40)] + [(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    scores = toxicity.scored(docs, toxicity.train(docs, labels))
    assert scores.count() == 80 and scores.columns == [*docs.columns, "score"]
    lowest, highest = (scores.where(f"lower(text) {c} '%fool%'").agg(f("score")).first()[0] for c, f in (("like", F.min), ("not like", F.max)))
    assert 0 <= highest < lowest <= 1
    untrained = toxicity.scored(docs, toxicity.train(docs, labels.where("false")))
    assert {r.score for r in untrained.select("score").distinct().collect()} == {0.5}
    assert toxicity.scored(docs.where("false"), toxicity.train(docs.where("false"), labels)).count() == 0
