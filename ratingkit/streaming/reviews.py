"""Structured Streaming jobs over the review log.

The log is read as a stream of Parquet files (``review_stream``); each job
keeps its progress in a checkpoint folder, so stopping and restarting it with
the same ``out`` folder resumes without losing or repeating a micro-batch.

Tables that only grow are written per micro-batch into ``<table>/batch_id=<n>``
with overwrite, so a batch replayed after a failure replaces its own files
instead of adding to them.  Tables with one row per key are merged by
``ratingkit.sources.keyed``: readers see each key once, as of the last batch.

State:

* ``review_ingest_stream`` drops repeated rows with Spark's state store,
  keyed on the whole row, so each micro-batch probes only its own keys; null
  ratings go to quarantine through a separate stateless query.
* ``review_stream_item_counts`` de-duplicates rows and keeps per-item sums
  in Spark's state store, and counts distinct reviewers per item with a
  second de-duplicating aggregation.
* ``review_stream_daily_counts`` keeps one state row per day, so late rows
  update their own day.
* ``review_stream_watermark_counts`` closes a day once the event-time
  watermark passes it and drops rows that arrive later.
* ``review_latest_upsert`` merges each batch into a keyed table, with the
  current row of every key held in the state store.

For very large state, set ``spark.sql.streaming.stateStore.providerClass`` to
the RocksDB provider in the session.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import schemas, storage
from ratingkit.sources import keyed, sinks
from ratingkit.functions.ratings import utc_day, utc_month

ROW_COLUMNS = ["user_key", "item_key", "rating", "ts"]
BATCH = "batch_id"
#: A micro-batch takes files up to this size, so that a long backlog is worked off in steps.
BYTES_PER_TRIGGER = 256 << 30
#: Files, and so tasks, that a month of a micro-batch is split over.
FILES_PER_MONTH = 4

ITEM_REVIEWS = "item_key string, n_reviews long, sum_rating double"
ITEM_REVIEWERS = "item_key string, n_reviewers long"
DAYS = "day date, n_reviews long, n_rated long, mean_rating double"
LATEST = "user_key string, item_key string, rating double, ts long, n_reviews long, first_ts long"


def review_stream(spark: SparkSession, source: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The review log as a stream: Parquet files arriving in ``source``.

    A micro-batch takes ``max_files_per_trigger`` files, or ``BYTES_PER_TRIGGER`` if that is not given.
    """
    reader = spark.readStream.schema(schemas.REVIEW_LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(source)


def table_stream(spark: SparkSession, folder: str, table: str = "review_log") -> DataFrame:
    """Stream a table of a folder: the files of its directory, or the single file named after it.

    The pattern matches just the table's own name.  Given as a pattern, the
    path may be a file or a directory, in any store that Spark reads.
    """
    return review_stream(spark, f"{folder.rstrip('/')}/{table}.parque[t]")


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches written under ``root``."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH} int")


def _merge_into(root: str, key: list[str], buckets: int = keyed.BUCKETS):
    """A sink that merges each micro-batch into a keyed table."""
    return lambda batch, batch_id: keyed.merge(batch, root, key, batch_id, buckets)


def _run(stream_writer, checkpoint: str, processing_time: str | None = None):
    """Start a query with its checkpoint.

    By default it drains the files available now and returns when done;
    with ``processing_time`` (for example ``"1 minute"``) it keeps running
    and the started query is returned.
    """
    q = stream_writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return q.trigger(processingTime=processing_time).start()
    query = q.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- ingest


def ingest(make_stream, out: str, processing_time: str | None = None):
    """Quarantine null-rating rows; append each distinct rated review to the clean table once.

    Two queries over the same source, each with its own checkpoint: a
    stateless one that writes null-rating rows to the quarantine table, and
    one that drops repeated rows with Spark's state store (keyed on all four
    columns, so a copy arriving months later is still recognised) and
    appends the rest, partitioned by event month.
    """
    nulls = make_stream().where(F.col("rating").isNull()).select(*ROW_COLUMNS)
    first = _run(nulls.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{out}/quarantine", batch_id)),
        f"{out}/_checkpoint_quarantine", processing_time)
    fresh = make_stream().where(F.col("rating").isNotNull()).select(*ROW_COLUMNS) \
        .dropDuplicates(ROW_COLUMNS).withColumn("month", utc_month("ts"))

    def append(batch: DataFrame, batch_id: int) -> None:
        # Adaptive execution is off in micro-batches, so the rows are dealt by hand.
        # Otherwise every task would write a file for every month.
        piece = F.pmod(F.xxhash64(*ROW_COLUMNS), F.lit(FILES_PER_MONTH))
        write_batch(batch.repartition("month", piece), f"{out}/clean", batch_id, partition_by=["month"])

    second = _run(fresh.writeStream.foreachBatch(append), f"{out}/_checkpoint_clean",
                  processing_time)
    return [first, second]


def review_ingest_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the review log into a clean table of distinct rated reviews."""
    base = out or storage.run_folder(spark, "review_ingest_stream")
    ingest(lambda: table_stream(spark, folder), base)
    return spark.read.parquet(f"{base}/clean").select(*ROW_COLUMNS)


REVIEW_INGEST_STREAM_SQL = """
SELECT DISTINCT user_key, item_key, rating, ts FROM review_log WHERE rating IS NOT NULL
"""


# ---------------------------------------------------------------- running counts


def item_counts(make_stream, out: str, processing_time: str | None = None):
    """Per-item distinct reviews, reviewers and mean stars, kept in streaming state.

    Two streaming aggregations over the same source, each with its own
    checkpoint: distinct rows summed per item, and distinct (item, reviewer)
    pairs counted per item.  Every micro-batch merges the items it
    changed into the two tables.
    """
    rated = make_stream().where(F.col("rating").isNotNull())
    reviews = rated.dropDuplicates(ROW_COLUMNS).groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("sum_rating"))
    first = _run(reviews.writeStream.outputMode("update").foreachBatch(
        _merge_into(f"{out}/item_reviews", ["item_key"])),
        f"{out}/_checkpoint_reviews", processing_time)
    rated = make_stream().where(F.col("rating").isNotNull())
    reviewers = rated.dropDuplicates(["item_key", "user_key"]).groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_reviewers"))
    second = _run(reviewers.writeStream.outputMode("update").foreachBatch(
        _merge_into(f"{out}/item_reviewers", ["item_key"])),
        f"{out}/_checkpoint_reviewers", processing_time)
    return [first, second]


def item_table(spark: SparkSession, out: str) -> DataFrame:
    """The per-item table: newest state of each item from both aggregations."""
    reviews = keyed.read(spark, f"{out}/item_reviews", ITEM_REVIEWS)
    reviewers = keyed.read(spark, f"{out}/item_reviewers", ITEM_REVIEWERS)
    return reviews.join(reviewers, "item_key").select(
        "item_key", F.col("n_reviews").cast("long").alias("n_reviews"),
        F.col("n_reviewers").cast("long").alias("n_reviewers"),
        (F.col("sum_rating") / F.col("n_reviews")).alias("mean_rating"))


def review_stream_item_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running per-item review counts, reviewers and mean stars over the stream."""
    base = out or storage.run_folder(spark, "review_stream_item_counts")
    item_counts(lambda: table_stream(spark, folder), base)
    return sinks.write_and_reload(item_table(spark, base), f"{base}/items")


REVIEW_STREAM_ITEM_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT user_key, item_key, rating, ts FROM review_log WHERE rating IS NOT NULL)
SELECT item_key, count(*) AS n_reviews, count(DISTINCT user_key) AS n_reviewers,
       avg(rating) AS mean_rating
FROM d GROUP BY item_key
"""


def daily_counts(stream: DataFrame, out: str, processing_time: str | None = None):
    """Per event day: all rows, rated rows and mean stars; late rows update their day."""
    days = stream.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"))
    return _run(days.writeStream.outputMode("update").foreachBatch(_merge_into(f"{out}/days", ["day"], buckets=1)), f"{out}/_checkpoint",
                processing_time)


def review_stream_daily_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily review counts by event time, with late rows added to their own day."""
    base = out or storage.run_folder(spark, "review_stream_daily_counts")
    daily_counts(table_stream(spark, folder), base)
    return keyed.read(spark, f"{base}/days", DAYS)


REVIEW_STREAM_DAILY_COUNTS_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS day, count(*) AS n_reviews, count(rating) AS n_rated,
       avg(rating) AS mean_rating
FROM review_log GROUP BY 1
"""


def watermark_counts(stream: DataFrame, out: str, lateness: str = "30 days",
                     processing_time: str | None = None):
    """Per event day, closed once the watermark passes the day's end; rows later
    than ``lateness`` behind the newest event time are dropped."""
    timed = stream.withColumn("event_time", F.timestamp_seconds("ts"))
    days = timed.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"))
    rows = days.select(utc_day(F.unix_seconds(F.col("w.start"))).alias("day"), "n_reviews",
                       "n_rated", "mean_rating")

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/days", batch_id)

    return _run(rows.writeStream.outputMode("append").foreachBatch(merge), f"{out}/_checkpoint",
                processing_time)


def review_stream_watermark_counts(spark: SparkSession, folder: str, out: str | None = None,
                                   lateness: str = "30 days") -> DataFrame:
    """Daily counts closed after a lateness bound; days still open at the end of
    the available data are not emitted yet."""
    base = out or storage.run_folder(spark, "review_stream_watermark_counts")
    watermark_counts(table_stream(spark, folder), base, lateness)
    return read_batches(spark, f"{base}/days", DAYS).select("day", "n_reviews", "n_rated", "mean_rating")


# ---------------------------------------------------------------- upsert


def latest_upsert(stream: DataFrame, out: str, processing_time: str | None = None):
    """Merge each batch into a table keyed by (user_key, item_key).

    The merge runs in Spark's state store: each key keeps its current row
    (greatest ts, then greatest rating), its row count and its first ts, and
    every micro-batch merges the rows of the keys it touched into the table.  A late
    row never replaces a newer one, so the table does not depend on batch
    boundaries or arrival order.
    """
    key = ["user_key", "item_key"]
    merged = stream.where(F.col("rating").isNotNull()).groupBy(*key).agg(
        F.max_by(F.struct("rating", "ts"), F.struct("ts", "rating")).alias("cur"),
        F.count(F.lit(1)).alias("n_reviews"), F.min("ts").alias("first_ts"))
    rows = merged.select(*key, "cur.rating", "cur.ts", "n_reviews", "first_ts")
    return _run(rows.writeStream.outputMode("update").foreachBatch(
        _merge_into(f"{out}/table", key)),
        f"{out}/_checkpoint", processing_time)


def review_latest_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current rating of every reviewer-item pair, merged batch by batch."""
    base = out or storage.run_folder(spark, "review_latest_upsert")
    latest_upsert(table_stream(spark, folder), base)
    return keyed.read(spark, f"{base}/table", LATEST)


REVIEW_LATEST_UPSERT_SQL = """
WITH r AS (SELECT * FROM review_log WHERE rating IS NOT NULL),
     a AS (SELECT user_key, item_key, max(ts) AS ts, count(*) AS n_reviews, min(ts) AS first_ts
           FROM r GROUP BY 1, 2)
SELECT a.user_key, a.item_key, max(r.rating) AS rating, a.ts, a.n_reviews, a.first_ts
FROM a JOIN r ON a.user_key = r.user_key AND a.item_key = r.item_key AND a.ts = r.ts
GROUP BY a.user_key, a.item_key, a.ts, a.n_reviews, a.first_ts
"""
