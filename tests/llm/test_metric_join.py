from __future__ import annotations

import numpy as np

from ratingkit.llm import metric_join
from ratingkit.llm.metric_join import linked_vectors


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "BLOCK", 40)  # several cells, some of several blocks
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(12, 8))
    vectors = np.repeat(centres, [150, *[14] * 11], axis=0) + pick.normal(size=(304, 8)) * 0.35
    vectors[5] = vectors[4]
    ids = pick.permutation(304) * 3
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = ids.copy()
    for _ in range(40):
        group = np.array([group[row].min() for row in linked])
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(df).collect()}
    assert got == {int(i): (int(row.sum()) - 1, int(g)) for i, row, g in zip(ids, linked, group)}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 label", "'x' n_links")
    got = linked_vectors(df).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    assert found[1] == (2, 1, True) and found[2] == (2, 1, False)
    assert all(found[k] == (0, k, True) for k in range(3, 10)) and found[None] == (0, None, False)
    assert linked_vectors(df.limit(0)).count() == 0
