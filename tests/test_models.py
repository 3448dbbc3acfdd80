"""Model jobs: structure, properties and agreement with brute-force scoring."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALSModel

from ratingkit.operators import als, classify
from ratingkit.plans import books, models
from tests.oracle import run_sql


def _factors(model: ALSModel):
    u = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    i = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    return u, i


def test_user_factors_solve_their_normal_equations(spark, tiny):
    rows = run_sql(tiny, f"SELECT user_id, isbn, rating FROM book_ratings WHERE {books.VALID}")
    enc = als.encode(spark.createDataFrame(rows), "user_id", "isbn")
    triples = enc.triples.toPandas()
    model = als.fit(enc.triples, rank=4, max_iter=10, reg=0.1, blocks=2)
    users, items = _factors(model)
    for uid in list(users)[:5]:
        mine = triples[triples.uid == uid]
        v = np.stack([items[i] for i in mine.iid])
        n = len(mine)
        lhs = v.T @ v + 0.1 * n * np.eye(4)
        rhs = v.T @ mine.rating.to_numpy()
        assert np.allclose(np.linalg.solve(lhs, rhs), users[uid], atol=1e-3)


def test_review_fit_job_reports_training_error(spark, tiny):
    row = models.review_fit_job(spark, tiny).first()
    want = run_sql(tiny, """SELECT count(*) AS n, count(DISTINCT user_key) AS u,
        count(DISTINCT item_key) AS i, var_pop(rating) AS v FROM review_log
        WHERE rating IS NOT NULL""")
    assert (row.n_ratings, row.n_users, row.n_items) == (want.n[0], want.u[0], want.i[0])
    assert 0 <= row.mse < want.v[0]


def test_reader_top_books_match_brute_force(spark, tiny):
    out = tempfile.mkdtemp(prefix="reader-top-")
    got = models.reader_top_books_job(spark, tiny, user_id=None, out=out).toPandas()
    model = ALSModel.load(f"{out}/model")
    users = spark.read.parquet(f"{out}/user_dictionary").toPandas()
    items = spark.read.parquet(f"{out}/item_dictionary").toPandas()
    uf, itf = _factors(model)
    user_id = got.user_id.iloc[0]
    uid = int(users[users.user_id == user_id].uid.iloc[0])
    scores = sorted(((-float(uf[uid] @ itf[i]), isbn) for isbn, i in
                     zip(items.isbn, items.iid) if i in itf))
    assert list(got.sort_values("rank").isbn) == [isbn for _, isbn in scores[:5]]
    assert list(got["rank"]) == sorted(got["rank"]) or set(got["rank"]) == {1, 2, 3, 4, 5}
    titles = run_sql(tiny, "SELECT DISTINCT isbn, title FROM books")
    t = dict(zip(titles.isbn, titles.title))
    for isbn, title in zip(got.isbn, got.title):
        assert t.get(isbn) == (title if title is not None else None)


def test_unknown_reader_gets_no_list(spark, tiny):
    assert models.reader_top_books_job(spark, tiny, user_id=-5).count() == 0


def test_explicit_training_scores_the_same_rows_better(spark, small):
    got = {r.training: r for r in models.explicit_training_gain(spark, small).collect()}
    assert got["explicit"].n_train < got["all"].n_train
    assert got["explicit"].n_scored == got["all"].n_scored > 0
    assert got["all"].gain_pct == 0 and got["explicit"].mse < got["all"].mse


def test_few_items_train_in_few_blocks():
    assert als.item_block_count(48_000_000, 100, blocks=48) == 4
    assert als.item_block_count(480_000_000, 100, blocks=48) == 10  # no block grows without end
    assert als.item_block_count(48_000_000, 2_000_000, blocks=48) == 48
    assert als.item_block_count(0, 0, blocks=10) == 1


def test_more_ratings_train_in_more_blocks_up_to_a_bound():
    counts = {10**3: 10, 10**6: 10, 10**9: 316, 10**12: 4000}
    assert {n: als.block_count(n, cores=1000) for n in counts} == counts
    assert als.block_count(10**12, cores=1) == als.LEAST_BLOCKS


def test_training_keeps_few_iterations_on_disk(spark, monkeypatch):
    intervals, trainer = [], als.ALS

    def noted(**settings):
        intervals.append(settings["checkpointInterval"])
        return trainer(**settings)

    monkeypatch.setattr(als, "ALS", noted)
    triples = spark.range(60).selectExpr("int(id % 20) uid", "int(id % 7) iid", "double(id % 5) rating")
    als.fit(triples, rank=2, max_iter=4, reg=0.1)
    assert 1 <= intervals[0] <= 3


def test_holdout_counts_add_up(spark, tiny):
    got = {r.split: r for r in models.book_als_holdout(spark, tiny).collect()}
    valid = run_sql(tiny, f"SELECT count(*) AS n FROM book_ratings WHERE {books.VALID}").n[0]
    assert got["train"].n_rows + got["test"].n_rows == valid
    assert got["train"].n_unscored == 0
    for r in got.values():
        assert r.n_scored + r.n_unscored == r.n_rows
    assert got["train"].mse < got["test"].mse


def test_top_items_per_user_excludes_rated_items_exactly(spark, tiny):
    rows = run_sql(tiny, "SELECT user_key, item_key, rating FROM review_log WHERE rating IS NOT NULL")
    enc = als.encode(spark.createDataFrame(rows), "user_key", "item_key")
    triples = enc.triples.persist()
    model = als.fit(triples, rank=3, max_iter=5, reg=0.05, blocks=2)
    got = als.top_items_per_user(model, enc, 10, exclude=triples.select("uid", "iid")).toPandas()
    uf, itf = _factors(model)
    t = triples.toPandas()
    users = enc.users.toPandas()
    items = enc.items.toPandas()
    key_of_item = dict(zip(items.iid, items.item_key))
    seen = t.groupby("uid").iid.apply(set).to_dict()
    for uid, key in list(zip(users.uid, users.user_key))[:60]:
        ranked = sorted((-float(uf[uid] @ itf[i]), i) for i in itf if i not in seen[uid])[:10]
        mine = got[got.user_key == key].sort_values("rank")
        assert list(mine.item_key) == [key_of_item[i] for _, i in ranked], key


def test_top_items_per_user_breaks_ties_by_id(spark):
    # Made-up ratings: reader 1 alone rated items 1 to 40 alike, reader 3 gave only zeros.
    rows = [(1, i, 5.0) for i in range(1, 41)] + [(2, i, 4.0) for i in (41, 42, 43)] + [(2, 1, 3.0), (3, 2, 0.0), (3, 44, 0.0)]
    enc = als.encode(spark.createDataFrame(rows, "user_id int, item int, rating double"), "user_id", "item")
    triples = enc.triples.persist()
    model = als.fit(triples, rank=2, max_iter=3, reg=0.1, blocks=2)
    uf, itf = _factors(model)
    for exclude in (triples.select("uid", "iid"), triples.where("uid != 1 or iid < 10").select("uid", "iid"), None):
        seen = {(r.uid, r.iid) for r in exclude.collect()} if exclude is not None else set()
        got = als.top_items_per_user(model, enc, 5, exclude=exclude).toPandas()
        for uid in uf:
            ranked = sorted((-round(float(uf[uid] @ itf[i]), 5), i) for i in itf if (uid, i) not in seen)[:5]
            mine = got[got.user_id == uid].sort_values("rank")
            assert list(mine.item) == [i for _, i in ranked], (uid, exclude)


def test_block_sweep_ranks_settings_by_time(spark, tiny):
    got = models.als_block_sweep(spark, tiny, blocks=(models.AUTOMATIC, 2)).toPandas().sort_values("position")
    assert list(got.position) == [1, 2] and got.seconds.is_monotonic_increasing and got.seconds.min() > 0
    n_blocks = dict(zip(got.block_param, got.n_blocks))
    assert n_blocks == {models.AUTOMATIC: als.LEAST_BLOCKS, 2: 2}
    assert got.mse.max() < 1.2 * got.mse.min()


def test_onboarding_recommendations_skip_rated_jokes(spark, tiny):
    got = models.joke_onboarding_recommendations(spark, tiny).toPandas()
    rated = run_sql(tiny, """SELECT user_id, joke_id FROM onboarding_ratings
        WHERE joke_id BETWEEN 1 AND 100 AND rating BETWEEN -10 AND 10""")
    assert set(got.user_id) == set(rated.user_id)
    pairs = set(zip(rated.user_id, rated.joke_id))
    assert not any((u, j) in pairs for u, j in zip(got.user_id, got.joke_id))
    assert (got.groupby("user_id").size() == 5).all()


def test_classifier_learns_a_separable_set(spark):
    # Made-up rows: the class is fully decided by the first feature.
    rows = [(float(c), float(c * 10 + d), float(d)) for c in range(3) for d in range(10)] * 5
    df = spark.createDataFrame(rows, "label double, a double, b double")
    data = classify.labeled_features(df, "label", ["a", "b"])
    model = classify.fit_rating_classifier(data, fit_intercept=True)
    acc = classify.accuracy_metrics(classify.classify_ratings(model, data)).first().accuracy
    assert acc > 0.9


def test_rating_classifier_job_counts(spark, tiny):
    row = models.rating_classifier_job(spark, tiny).first()
    valid = run_sql(tiny, f"SELECT count(*) AS n FROM book_ratings WHERE {books.VALID}").n[0]
    assert row.n_train + row.n_test == valid
    assert 0 <= row.accuracy <= 1


@pytest.mark.parametrize("job", [models.als_iteration_sweep])
def test_iteration_sweep_gain_is_relative_to_one_iteration(spark, tiny, job):
    got = job(spark, tiny).toPandas().sort_values("max_iter")
    assert list(got.max_iter) == models.SWEEP_ITERS
    assert got.gain_pct.iloc[0] == 0
    assert (got.mse >= 0).all()
    first = got.mse.iloc[0]
    assert np.allclose(got.gain_pct, (first - got.mse) / first * 100)


def test_joke_fit_job_summary(spark, tiny):
    row = models.joke_fit_job(spark, tiny).first()
    n = run_sql(tiny, "SELECT count(*) AS n FROM (" +
                "UNPIVOT joke_ratings ON COLUMNS('^r[0-9]+$') INTO NAME c VALUE v) "
                "WHERE v IS NOT NULL AND v <> 99").n[0]
    assert row.n_ratings == n and row.rank == 20
    assert pd.notna(row.train_mse)


def test_factor_table_scoring_matches_the_model(spark, tiny):
    rows = run_sql(tiny, f"SELECT user_id, isbn, rating FROM book_ratings WHERE {books.VALID}")
    enc = als.encode(spark.createDataFrame(rows), "user_id", "isbn")
    model = als.fit(enc.triples, rank=4, max_iter=5, reg=0.1, blocks=2)
    by_model = {(r.uid, r.iid): r.prediction for r in als.score(model, enc.triples).collect()}
    by_tables = {(r.uid, r.iid): r.prediction for r in
                 als.score_factors(enc.triples, model.userFactors, model.itemFactors).collect()}
    assert by_model.keys() == by_tables.keys()
    assert all(abs(by_model[k] - by_tables[k]) < 1e-4 for k in by_model)


def test_a_pair_rated_twice_gives_two_scored_rows(spark):
    actual = spark.createDataFrame([(1, 1, 4.0), (1, 1, 5.0), (2, 1, 3.0)],
                                   "uid int, iid int, rating double")
    predicted = spark.createDataFrame([(1, 1, 4.5), (1, 1, 4.5), (2, 1, 3.5)],
                                      "uid int, iid int, prediction double")
    joined = als.join_predictions(actual, predicted)
    assert joined.count() == 3


def test_review_top_items_job_lists_unreviewed_items_for_every_reviewer(spark, tiny):
    got = models.review_top_items_for_reviewers(spark, tiny).toPandas()
    rows = run_sql(tiny, "SELECT user_key, item_key FROM review_log WHERE rating IS NOT NULL")
    seen = set(zip(rows.user_key, rows.item_key))
    n_items = rows.item_key.nunique()
    per_user = rows.groupby("user_key").item_key.nunique()
    assert set(got.user_key) == {u for u, n in per_user.items() if n < n_items}
    assert not any((u, i) in seen for u, i in zip(got.user_key, got.item_key))
    for user, g in got.groupby("user_key"):
        k = min(10, n_items - per_user[user])
        assert sorted(g["rank"]) == list(range(1, k + 1))
        ordered = g.sort_values("rank")
        assert ordered.score.is_monotonic_decreasing


def test_similar_books_match_brute_force(spark, tiny, tmp_path):
    got = models.similar_books_job(spark, tiny, out=str(tmp_path)).toPandas()
    factors = {r.id: np.array(r.features, float) for r in spark.read.parquet(f"{tmp_path}/model/itemFactors").collect()}
    isbns = dict(map(tuple, spark.read.parquet(f"{tmp_path}/item_dictionary").select("iid", "isbn").collect()))
    unit = {i: v / np.linalg.norm(v) for i, v in factors.items() if v.any()}
    assert set(got.isbn) == {isbns[i] for i in unit}
    lists = {isbn: own.sort_values("rank") for isbn, own in got.groupby("isbn")}
    for i in sorted(unit)[:150]:
        best = sorted((-np.round(unit[i] @ v, 6), isbns[j]) for j, v in unit.items() if j != i)
        own = lists[isbns[i]]
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own.similarity, [-s for s, _ in best[:5]], atol=2e-6)
        assert all(a > b - 2e-6 for a, b in zip(own.similarity, own.similarity[1:]))
    both = got.merge(got, left_on=["isbn", "similar_isbn"], right_on=["similar_isbn", "isbn"])
    assert len(both) and (both.similarity_x == both.similarity_y).all()


def test_gain_intervals_agree_with_plain_resampling(spark, tiny, tmp_path):
    got = {r.baseline: r for r in models.model_gain_confidence(spark, tiny, out=str(tmp_path)).collect()}
    rows = spark.read.parquet(f"{tmp_path}/scored").toPandas()
    rng = np.random.default_rng(0)
    errors = rows.assign(**{c: (rows.rating - rows[c]) ** 2 for c in ("model", "mean", "book")}).groupby("user_id")[["model", "mean", "book"]].sum().to_numpy()
    draws = np.array([errors[rng.integers(0, len(errors), len(errors))].sum(axis=0) for _ in range(4000)])
    for k, name in enumerate(("mean", "book"), 1):
        low, high = np.quantile((draws[:, k] - draws[:, 0]) / draws[:, k] * 100, [0.025, 0.975])
        row, slack = got[name], (high - low) / 10
        assert row.n_scored == len(rows) and np.isclose(row.gain_pct, (errors[:, k].sum() - errors[:, 0].sum()) / errors[:, k].sum() * 100)
        assert abs(row.low_pct - low) < slack and abs(row.high_pct - high) < slack


def test_what_is_known_beats_bare_ids(spark, small):
    got = {r.features: r for r in models.rating_features_job(spark, small).collect()}
    assert set(got) == {"none", "ids", "profile"} and len({(r.n_train, r.n_test) for r in got.values()}) == 1
    assert got["profile"].accuracy >= max(got["ids"].accuracy, got["none"].accuracy)


def test_a_rating_never_enters_its_own_features(spark):
    # Made-up ratings, one of them repeated; the second table differs in that pair alone.
    rows = [(n % 7, f"b{n % 5}", float(n % 11), "train" if n % 3 else "test") for n in range(80)]
    own = (1, "b1", 9.0, "train")
    features = []
    for rating in (9.0, 2.0):
        data = [*rows, own, (1, "b1", rating, "train")]
        data = [(u, b, rating if (u, b) == (1, "b1") else r, f) for u, b, r, f in data]
        table, names = classify.cross_fitted(spark.createDataFrame(data, "u int, b string, rating double, fold string"), ["u", "b"], ["u", "b"])
        features.append({tuple(r) for r in table.where("u = 1 and b = 'b1' and fold = 'train'").select(*names).collect()})
        assert not table.where("isnull(u_mean) or isnan(b_mean)").count()
    assert features[0] == features[1] and len(features[0]) == 1


def test_jokes_are_recommended_from_wide_files(spark, tmp_path):
    # Made-up lines: two kinds of users who like opposite jokes.
    rng = np.random.default_rng(3)
    wide = np.full((120, 100), 99.0)
    for user in range(120):
        rated = rng.choice(20, 14, replace=False)
        wide[user, rated] = np.where((rated + user) % 2, 8, -8) + rng.normal(size=14).round(2)
    wide[5] = 99
    for part in range(3):
        lines = [",".join([str(int((row != 99).sum())), *map(str, row)]) for row in wide[part * 40 : part * 40 + 40]]
        (tmp_path / f"f{part}.csv").write_text("\n".join(lines) + "\n")
    got = models.recommend_jokes(spark, f"{tmp_path}/*.csv", out=f"{tmp_path}/out").toPandas()
    assert set(got.user_id) == set(range(1, 121)) - {6}
    assert all(wide[u - 1, j - 1] == 99 for u, j in zip(got.user_id, got.joke_id))
    first = got[got["rank"] == 1]
    assert np.mean([(j - 1 + u - 1) % 2 for u, j in zip(first.user_id, first.joke_id)]) > 0.9
    errors = spark.read.parquet(f"{tmp_path}/out/held_out_errors").toPandas()
    assert len(errors) == 4 and errors[errors.best].mse.item() == errors.mse.min()
