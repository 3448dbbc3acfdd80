"""Review-log reports against SQL, and sketch bounds against exact counts."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from ratingkit.plans import reviews
from ratingkit.sources import tables
from tests.oracle import assert_matches_sql, run_sql

CASES = [
    (reviews.duplicate_review_report, reviews.DUPLICATE_REVIEW_REPORT_SQL),
    (reviews.review_rating_revisions, reviews.REVIEW_RATING_REVISIONS_SQL),
    (reviews.review_monthly_trend, reviews.REVIEW_MONTHLY_TREND_SQL),
    (reviews.review_daily_counts, reviews.REVIEW_DAILY_COUNTS_SQL),
    (reviews.review_item_stats, reviews.REVIEW_ITEM_STATS_SQL),
    (reviews.reviewer_stats, reviews.REVIEWER_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job", [reviews.reviewer_stats, reviews.review_daily_counts])
def test_each_review_moves_once(spark, tiny, capsys, monkeypatch, job):
    monkeypatch.setattr(reviews, "ROWS_PER_TASK", 50)
    job(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Expand" not in plan
    n_tasks = int(re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)[1])
    assert n_tasks == tables.review_log(spark, tiny).count() // 50


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_review_key_dictionary_is_dense_per_kind(spark, request, which):
    folder = request.getfixturevalue(which)
    got = reviews.review_key_dictionary(spark, folder).toPandas()
    want = run_sql(folder, """
        SELECT 'user' AS kind, user_key AS key, count(*) AS n FROM review_log GROUP BY 2
        UNION ALL SELECT 'item', item_key, count(*) FROM review_log GROUP BY 2""")
    for kind in ("user", "item"):
        g = got[got.kind == kind]
        w = want[want.kind == kind]
        assert sorted(g.id) == list(range(1, len(w) + 1))
        assert dict(zip(g.key, g.n_rows)) == dict(zip(w.key, w.n))


def test_key_dictionary_refresh_keeps_initial_ids(spark, odd):
    cutoff = reviews.DEFAULT_CUTOFF_TS
    got = reviews.key_dictionary_refresh(spark, odd, cutoff).toPandas()
    early = set(run_sql(odd, f"SELECT DISTINCT user_key FROM review_log WHERE ts < {cutoff}")
                .user_key)
    everyone = set(run_sql(odd, "SELECT DISTINCT user_key FROM review_log").user_key)
    assert len(got) == len(everyone) == got.user_key.nunique()
    initial = got[got.batch == "initial"]
    update = got[got.batch == "update"]
    assert set(initial.user_key) == early
    assert sorted(initial.id) == list(range(1, len(early) + 1))
    assert sorted(update.id) == list(range(len(early) + 1, len(everyone) + 1))


def test_approx_distinct_reviewers_within_bounds(spark, small):
    got = reviews.approx_distinct_reviewers_by_month(spark, small).toPandas()
    exact = run_sql(small, """
        SELECT CAST(date_trunc('month', (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))) AS DATE) AS month,
               count(*) AS n, count(DISTINCT user_key) AS d FROM review_log GROUP BY 1""")
    exact["month"] = exact.month.astype(str)
    got["month"] = got.month.astype(str)
    merged = exact.merge(got, on="month", how="outer")
    assert len(merged) == len(exact) == len(got)
    assert (merged.n == merged.n_reviews).all()
    for d, a in zip(merged.d, merged.approx_reviewers):
        if d < 100:
            assert a == d
        else:
            assert abs(a - d) <= 0.05 * d


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_items_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = reviews.approx_heavy_items(spark, folder).toPandas()
    exact = run_sql(folder, "SELECT item_key, count(*) AS c FROM review_log GROUP BY 1")
    n = exact.c.sum()
    counts = dict(zip(exact.item_key, exact.c))
    must = {k for k, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got.item_key)
    for k, est in zip(got.item_key, got.est_reviews):
        assert counts[k] >= 0.009 * n
        assert abs(est - counts[k]) <= 0.001 * n


def test_late_review_report_flags_rows_behind_the_running_maximum(spark, tiny):
    got = reviews.late_review_report(spark, tiny, min_lateness_days=30, chunk_rows=500)
    rows = got.select("row_index", "ts", "max_ts_before").toPandas()
    log = spark.read.parquet(f"{tiny}/review_log.parquet").select(
        "ts", F.col("_metadata.row_index").alias("row_index")).toPandas()
    log = log.sort_values("row_index")
    running = log.ts.cummax().shift(1)
    expected = log[(running - log.ts) > 30 * 86400]
    assert sorted(rows.row_index) == sorted(expected.row_index)
    assert all(not math.isnan(v) for v in rows.max_ts_before)


def test_approx_distinct_uses_the_sketch_for_large_groups(spark):
    from ratingkit.operators import approx
    big = spark.range(60_000).select(F.lit("big").alias("g"), F.col("id").cast("string").alias("k"))
    small = spark.range(50).select(F.lit("small").alias("g"), F.col("id").cast("string").alias("k"))
    got = {r.g: r.approx_distinct for r in
           approx.approx_distinct_by(big.unionByName(small).unionByName(small), "g", "k").collect()}
    assert got["small"] == 50
    assert abs(got["big"] - 60_000) <= 0.05 * 60_000
