"""Streaming jobs: results after a stop and restart equal the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ratingkit.sources import keyed
from ratingkit.streaming import reviews as stream_jobs
from tests.oracle import assert_matches_sql


def _arriving_files(folder: str, parts: int = 3) -> tuple[str, list[str]]:
    """Split the review log into ``parts`` files in arrival order (test input)."""
    table = pq.read_table(os.path.join(folder, "review_log.parquet"))
    staging = tempfile.mkdtemp(prefix="arrivals-")
    names = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        name = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return staging, names


def _run_with_restart(spark, folder, job, factory=False):
    _, files = _arriving_files(folder)
    source = tempfile.mkdtemp(prefix="source-")
    out = tempfile.mkdtemp(prefix="out-")

    def start():
        make = lambda: stream_jobs.review_stream(spark, source, max_files_per_trigger=1)
        job(make if factory else make(), out)

    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    start()
    # Stopped here; the last file arrives and the job is started again.
    os.link(files[2], os.path.join(source, os.path.basename(files[2])))
    start()
    # A third start with nothing new must not change anything.
    start()
    return out


INGEST_SQL = stream_jobs.REVIEW_INGEST_STREAM_SQL
ITEM_COUNTS_SQL = stream_jobs.REVIEW_STREAM_ITEM_COUNTS_SQL
DAILY_SQL = stream_jobs.REVIEW_STREAM_DAILY_COUNTS_SQL
UPSERT_SQL = stream_jobs.REVIEW_LATEST_UPSERT_SQL


@pytest.mark.parametrize("which", ["odd"])
def test_ingest_survives_restart(spark, request, which):
    folder = request.getfixturevalue(which)
    out = _run_with_restart(spark, folder, stream_jobs.ingest, factory=True)
    got = spark.read.parquet(f"{out}/clean").select(*stream_jobs.ROW_COLUMNS)
    assert_matches_sql(got, folder, INGEST_SQL)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == spark.read.parquet(f"{folder}/review_log.parquet") \
        .where("rating IS NULL").count()


def test_ingest_writes_few_files_for_a_month(spark, tmp_path):
    # Made-up reviews, all of one month.
    spark.range(400).selectExpr("string(id) user_key", "string(id % 7) item_key", "double(id % 5 + 1) rating", "id ts") \
        .write.parquet(f"{tmp_path}/log")
    stream_jobs.ingest(lambda: stream_jobs.review_stream(spark, f"{tmp_path}/log"), f"{tmp_path}/out")
    clean = spark.read.parquet(f"{tmp_path}/out/clean")
    assert clean.count() == 400 and len(clean.inputFiles()) <= stream_jobs.FILES_PER_MONTH


def test_item_counts_survive_restart(spark, odd):
    out = _run_with_restart(spark, odd, stream_jobs.item_counts, factory=True)
    items = stream_jobs.item_table(spark, out)
    assert_matches_sql(items, odd, ITEM_COUNTS_SQL, rel=1e-9)


def test_daily_counts_survive_restart(spark, odd):
    out = _run_with_restart(spark, odd, stream_jobs.daily_counts)
    days = keyed.read(spark, f"{out}/days", stream_jobs.DAYS)
    assert_matches_sql(days, odd, DAILY_SQL, rel=1e-9)


def test_latest_upsert_survives_restart(spark, odd):
    out = _run_with_restart(spark, odd, stream_jobs.latest_upsert)
    table = keyed.read(spark, f"{out}/table", stream_jobs.LATEST)
    assert_matches_sql(table, odd, UPSERT_SQL)


def _watermark_replay(folder: str, lateness_s: int) -> dict:
    """Event-time semantics replayed by hand over the three arriving files.

    Each file is one micro-batch.  The watermark after a batch is the newest
    event time seen so far minus the lateness.  Spark drops a row as late
    against the watermark that held one batch earlier than the one used to
    close windows, so rows of batch i are dropped when older than the
    watermark set after batch i - 2.  A day is emitted once the final
    watermark reaches its end.
    """
    import pandas as pd
    table = pq.read_table(os.path.join(folder, "review_log.parquet")).to_pandas()
    step = -(-len(table) // 3)
    marks = []
    newest = None
    kept = []
    for i in range(3):
        part = table.iloc[i * step:(i + 1) * step]
        if i >= 2:
            part = part[part.ts >= marks[i - 2]]
        kept.append(part)
        top = int(table.iloc[i * step:(i + 1) * step].ts.max())
        newest = top if newest is None else max(newest, top)
        marks.append(newest - lateness_s)
    watermark = marks[-1]
    rows = pd.concat(kept)
    rows = rows.assign(day=(rows.ts // 86400))
    out = {}
    for day, g in rows.groupby("day"):
        if (day + 1) * 86400 <= watermark:
            out[int(day)] = (len(g), int(g.rating.notna().sum()))
    return out


def test_watermark_counts_match_a_replay(spark, odd):
    out = _run_with_restart(spark, odd, stream_jobs.watermark_counts)
    days = spark.read.parquet(f"{out}/days").toPandas()
    assert days.day.is_unique
    got = {int(pd_day.toordinal() - 719163): (n, r)
           for pd_day, n, r in days[["day", "n_reviews", "n_rated"]].itertuples(index=False)}
    assert got == _watermark_replay(odd, 30 * 86400)


def test_folder_jobs_match_batch_answers(spark, tiny):
    assert_matches_sql(stream_jobs.review_ingest_stream(spark, tiny), tiny, INGEST_SQL)
    assert_matches_sql(stream_jobs.review_stream_daily_counts(spark, tiny), tiny, DAILY_SQL)


def test_daily_counts_as_a_running_stream(spark, odd):
    _, files = _arriving_files(odd)
    source = tempfile.mkdtemp(prefix="source-")
    out = tempfile.mkdtemp(prefix="out-")
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))
    query = stream_jobs.daily_counts(stream_jobs.review_stream(spark, source), out,
                                     processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    days = keyed.read(spark, f"{out}/days", stream_jobs.DAYS)
    assert_matches_sql(days, odd, DAILY_SQL, rel=1e-9)


def test_table_stream_reads_a_directory_by_uri(spark, tiny, tmp_path):
    log = spark.read.parquet(f"{tiny}/review_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/review_log.parquet")
    got = stream_jobs.review_stream_item_counts(spark, f"file://{tmp_path}")
    assert got.count() == log.where("rating is not null").select("item_key").distinct().count()
