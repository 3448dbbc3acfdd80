from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from ratingkit.llm.components import components
from ratingkit.llm.near_text import largest_difference, near_duplicates, odd_sketch
from tests.llm.corpus import frame, odd_documents, sentence


def _set(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _expected(texts):
    sets, group = {k: _set(t) for k, t in texts.items()}, {k: k for k in texts}
    for _ in texts:
        for a, b in combinations(texts, 2):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k]) for k in texts}


def test_groups_equal_those_of_all_pairs(spark):
    texts = {}
    for family in range(6):
        words = sentence(family, 100).split()
        for copy in range(15):
            pick, own = random.Random(100 * family + copy), list(words)
            for _ in range(pick.randint(0, 6)):
                own[pick.randrange(100)] = "changed"
            texts[1000 * (copy + 1) + family] = " ".join(own)
    got = near_duplicates(frame(spark, [(k, t, None, None, None) for k, t in texts.items()])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _expected(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    df = frame(spark, odd_documents()).selectExpr("*", "'x' kept", "1 n_shingles", "2 component_id")
    rows = near_duplicates(df).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(rows) == len(odd_documents())
    assert [got[k][1] for k in (1, 2, 3)] == [1, 1, 1] and got[2][2] is False
    assert got[4] == (0, 4, True) and got[5] == (0, 5, True) and got[6] == (0, 6, True)
    assert got[7] == (1, 7, True) and got[8] == (1, 7, False)
    assert got[9][0] > 50_000 and got[None][1:] == (None, False)


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_odd_sketches_pass_pairs_at_the_threshold():
    pick = np.random.default_rng(3)
    apart = []
    for _ in range(60):
        values = pick.integers(0, 2**63, 700, dtype=np.uint64)
        one, other = np.unique(values[:613]), np.unique(values[87:])  # 526 of 700 in common
        apart.append(int(np.bitwise_count(odd_sketch(one) ^ odd_sketch(other)).sum()))
    assert max(apart) <= largest_difference(75)
    unlike = odd_sketch(np.unique(pick.integers(0, 2**63, 700, dtype=np.uint64)))
    assert np.bitwise_count(unlike ^ odd_sketch(one)).sum() > largest_difference(75)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(8, 60)] + [(7, 7), (None, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(101, 141)} | {k: 7 for k in range(8, 60)}
