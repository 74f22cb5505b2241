"""Hard negatives against the scores of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from kpiloom.llm import hard_negatives
from kpiloom.llm.hard_negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def expected(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[tuple]:
    whole, found = np.floor(256 * vectors).astype(np.int64), []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            inside = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found += [(ids[i], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(inside[:10])]
    return sorted(tuple(map(int, r)) for r in found)


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 12)
    monkeypatch.setattr(hard_negatives, "WAVE_TREES", 3)  # several turns
    rng = np.random.default_rng(6)
    n = 700
    ids, labels = rng.permutation(n), np.where(rng.random(n) < 0.4, 0, rng.integers(0, 5, n))
    vectors = rng.normal(size=(n, 8)) + 2 * np.eye(8)[labels]
    vectors[100:220] = vectors[100]  # ties
    rows = [(int(i), int(k), v.tolist(), "x") for i, k, v in zip(ids, labels, vectors)]
    rows += [rows[0], rows[1], (None, 1, [1.0] * 8, None), (5000, None, [1.0] * 8, None), (5010, 1, None, None), (5020, 1, [], None),
             (5030, 1, [None] * 8, None), (5040, 1, [float("nan")] * 8, None), (5050, 1, [float("inf")] * 8, None)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == expected(ids, labels, vectors)


def test_short_vectors_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, 1, [1.0, 1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.5, 0.0], "")], SCHEMA)
    got = mine_hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_spanning_tree_is_as_short_as_possible():
    points = np.random.default_rng(7).normal(size=(60, 3))
    order, parents, edges = spanning_tree(points)
    assert sorted(order) == list(range(60)) and all(p < i for i, p in enumerate(parents))
    apart = np.linalg.norm(points[:, None] - points, axis=2)
    group, total = list(range(60)), 0.0
    for a, b in sorted(((a, b) for a in range(60) for b in range(a)), key=lambda e: apart[e]):
        if group[a] != group[b]:
            total += apart[a, b]
            group = [group[b] if g == group[a] else g for g in group]
    assert np.isclose(edges.sum(), total)
