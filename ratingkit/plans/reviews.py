"""Reports over the review log: volumes, per-key statistics, duplicates, dictionaries.

The log is the largest table and its keys are skewed (one item draws about a
tenth of all rows), so every per-key report is a grouped aggregation with
map-side partial aggregation; nothing is joined before it is aggregated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit import storage
from ratingkit.functions.ratings import utc_day, utc_month
from ratingkit.operators import approx, catalogue, keys
from ratingkit.sources import sinks, tables

#: Reviews that one task sorts, so that large logs get more tasks and not larger ones.
ROWS_PER_TASK = 1_000_000

# 2010-01-01 00:00:00 UTC, the default split between the initial and the updated dictionary.
DEFAULT_CUTOFF_TS = 1262304000


def duplicate_review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer-item pairs with several log rows: re-sent copies against re-reviews.

    Rows are first collapsed per (pair, rating, ts), so the pair-level step sees
    one row per distinct review and counts copies from the first step.  Both
    steps group rows that lie together after one shuffle by pair.
    """
    log = tables.review_log(spark, folder).repartition("user_key", "item_key")
    per_row = log.groupBy("user_key", "item_key", "rating", "ts").agg(
        F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("user_key", "item_key")
        .agg(
            F.sum("copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("rating", F.struct("ts", "rating")).alias("latest_rating"),
        )
        .where(F.col("n_rows") >= 2)
        .select("user_key", "item_key", "n_rows", "n_distinct_rows",
                (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_resent"),
                "first_ts", "last_ts", "latest_rating")
    )


def review_rating_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest stars of reviewer-item pairs reviewed at different times, and the change.

    Of reviews at the same time the greatest rating counts.  Rows without a
    rating and re-sent copies are ignored.
    """
    log = tables.review_log(spark, folder).where(F.col("rating").isNotNull())
    distinct = log.repartition("user_key", "item_key").dropDuplicates(["user_key", "item_key", "rating", "ts"])
    return (
        distinct.groupBy("user_key", "item_key")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("latest_ts"),
            F.min_by("rating", F.struct("ts", -F.col("rating"))).alias("first_rating"),
            F.max_by("rating", F.struct("ts", "rating")).alias("latest_rating"),
        )
        .where(F.col("first_ts") < F.col("latest_ts"))
        .withColumn("change", F.col("latest_rating") - F.col("first_rating"))
    )


REVIEW_RATING_REVISIONS_SQL = """
WITH ends AS (
  SELECT user_key, item_key, count(DISTINCT (rating, ts)) AS n_reviews,
         min(ts) AS first_ts, max(ts) AS latest_ts
  FROM review_log WHERE rating IS NOT NULL GROUP BY ALL HAVING min(ts) < max(ts))
SELECT e.user_key, e.item_key, n_reviews, first_ts, latest_ts,
       max(CASE WHEN ts = first_ts THEN rating END) AS first_rating,
       max(CASE WHEN ts = latest_ts THEN rating END) AS latest_rating,
       max(CASE WHEN ts = latest_ts THEN rating END) - max(CASE WHEN ts = first_ts THEN rating END) AS change
FROM ends e JOIN review_log l ON l.user_key = e.user_key AND l.item_key = e.item_key
GROUP BY ALL
"""


DUPLICATE_REVIEW_REPORT_SQL = """
WITH d AS (SELECT user_key, item_key, rating, ts, count(*) AS c
           FROM review_log GROUP BY ALL),
     p AS (SELECT user_key, item_key, sum(c) AS n_rows, count(*) AS n_distinct_rows,
                  min(ts) AS first_ts, max(ts) AS last_ts
           FROM d GROUP BY user_key, item_key HAVING sum(c) >= 2),
     l AS (SELECT d.user_key, d.item_key, max(d.rating) AS latest_rating
           FROM d JOIN p ON d.user_key = p.user_key AND d.item_key = p.item_key
                        AND d.ts = p.last_ts
           GROUP BY d.user_key, d.item_key)
SELECT p.user_key, p.item_key, CAST(n_rows AS BIGINT) AS n_rows, n_distinct_rows,
       CAST(n_rows - n_distinct_rows AS BIGINT) AS n_resent, first_ts, last_ts, latest_rating
FROM p JOIN l ON p.user_key = l.user_key AND p.item_key = l.item_key
"""


def review_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly review volume, rated count and mean stars, with a running total.

    The running total is a window over the monthly table, one row per month:
    its size is set by the time span of the log, not by its row count.
    """
    log = tables.review_log(spark, folder)
    monthly = log.groupBy(utc_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month", "n_reviews", "n_rated", "mean_rating",
                          F.sum("n_reviews").over(running).cast("long").alias("cumulative_reviews"))


REVIEW_MONTHLY_TREND_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))) AS DATE) AS month,
                  count(*) AS n_reviews, count(rating) AS n_rated, avg(rating) AS mean_rating
           FROM review_log GROUP BY 1)
SELECT month, n_reviews, n_rated, mean_rating,
       CAST(sum(n_reviews) OVER (ORDER BY month) AS BIGINT) AS cumulative_reviews
FROM m
"""


def _with_firsts(rows: DataFrame, group: str, values: list[str]) -> DataFrame:
    """Adds ``first_<value>``: whether a row is the one that counts for this value within its group.

    Several distinct counts at once would move a row for each of them and hold
    all distinct values of a task in memory.  Here every row moves once, to its
    group, and is sorted there.
    """
    tasks = rows.count() // ROWS_PER_TASK
    wide = tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, group) if wide else rows.repartition(group)
    for value in values:
        same = Window.partitionBy(group, value).orderBy(value)
        rows = rows.withColumn(f"first_{value}", F.col(value).isNotNull() & (F.row_number().over(same) == 1))
    return rows


def review_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily review volume, distinct reviewers and items, and mean stars."""
    log = tables.review_log(spark, folder).select(utc_day("ts").alias("day"), "user_key", "item_key", "rating")
    return _with_firsts(log, "day", ["user_key", "item_key"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if("first_user_key").alias("n_reviewers"),
        F.count_if("first_item_key").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    )


REVIEW_DAILY_COUNTS_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS day, count(*) AS n_reviews,
       count(DISTINCT user_key) AS n_reviewers, count(DISTINCT item_key) AS n_items,
       avg(rating) AS mean_rating
FROM review_log GROUP BY 1
"""


def review_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewed item: volume, reviewers, mean stars, first and last time, title."""
    log = tables.review_log(spark, folder)
    stats = log.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("user_key").alias("n_reviewers"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title"]) \
        .withColumnRenamed("isbn", "item_key")
    return stats.join(titles, "item_key", "left").select(
        "item_key", "title", "n_reviews", "n_reviewers", "mean_rating", "first_ts", "last_ts")


REVIEW_ITEM_STATS_SQL = """
SELECT item_key, t.title, count(*) AS n_reviews, count(DISTINCT user_key) AS n_reviewers,
       avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM review_log LEFT JOIN (SELECT DISTINCT isbn, title FROM books) t ON item_key = t.isbn
GROUP BY item_key, t.title
"""


def reviewer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: volume, distinct items, mean stars, active days, first and last time."""
    log = tables.review_log(spark, folder).withColumn("day", utc_day("ts"))
    return _with_firsts(log, "user_key", ["item_key", "day"]).groupBy("user_key").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if("first_item_key").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.count_if("first_day").alias("active_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


REVIEWER_STATS_SQL = """
SELECT user_key, count(*) AS n_reviews, count(DISTINCT item_key) AS n_items,
       avg(rating) AS mean_rating, count(DISTINCT (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))) AS active_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM review_log GROUP BY user_key
"""


# ---------------------------------------------------------------- dictionaries


def review_key_dictionary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Dense ids per kind of key ('user', 'item') with each key's row count; written out."""
    log = tables.review_log(spark, folder)
    base = out or storage.run_folder(spark, "review_key_dictionary")

    def dictionary(kind: str, column: str) -> DataFrame:
        counted = log.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n_rows"))
        numbered = keys.number_rows(counted, ["key"], "id")
        path = sinks.write_table(
            numbered.select(F.lit(kind).alias("kind"), "key",
                            F.col("id").cast("int").alias("id"), "n_rows"),
            f"{base}/{kind}_dictionary")
        return spark.read.parquet(path)

    # The two dictionaries are independent: build them from two driver threads.
    with ThreadPoolExecutor(max_workers=2) as pool:
        users = pool.submit(dictionary, "user", "user_key")
        items = pool.submit(dictionary, "item", "item_key")
        return users.result().unionByName(items.result())


# Ids are the key's rank in sorted (binary string) order, per kind.
REVIEW_KEY_DICTIONARY_SQL = """
WITH k AS (SELECT 'user' AS kind, user_key AS key, count(*) AS n_rows FROM review_log GROUP BY 2
           UNION ALL
           SELECT 'item', item_key, count(*) FROM review_log GROUP BY 2)
SELECT kind, key, CAST(row_number() OVER (PARTITION BY kind ORDER BY key) AS INTEGER) AS id, n_rows
FROM k
"""


def key_dictionary_refresh(spark: SparkSession, folder: str,
                           cutoff_ts: int = DEFAULT_CUTOFF_TS,
                           out: str | None = None) -> DataFrame:
    """Store a reviewer dictionary of keys seen before ``cutoff_ts``, then extend it.

    Keys first seen at or after the cutoff are appended with ids after the
    largest stored id; ids already issued never change.
    """
    base = out or storage.run_folder(spark, "key_dictionary_refresh")
    log = tables.review_log(spark, folder).select("user_key", "ts")
    initial = keys.build_dictionary(log.where(F.col("ts") < cutoff_ts), "user_key", "id")
    stored = sinks.write_and_reload(
        initial.select("user_key", "id", F.lit("initial").alias("batch")), f"{base}/initial")
    added = keys.extend_dictionary(stored, log.where(F.col("ts") >= cutoff_ts), "user_key", "id")
    update = sinks.write_and_reload(
        added.select("user_key", "id", F.lit("update").alias("batch")), f"{base}/update")
    return stored.unionByName(update)


# Initial keys ranked among themselves, then new keys after them, both in sorted order.
KEY_DICTIONARY_REFRESH_SQL = f"""
WITH i AS (SELECT DISTINCT user_key FROM review_log WHERE ts < {DEFAULT_CUTOFF_TS}),
     u AS (SELECT DISTINCT user_key FROM review_log
           WHERE user_key NOT IN (SELECT user_key FROM i)),
     n AS (SELECT count(*) AS n0 FROM i)
SELECT user_key, CAST(row_number() OVER (ORDER BY user_key) AS INTEGER) AS id,
       'initial' AS batch FROM i
UNION ALL
SELECT user_key, CAST((SELECT n0 FROM n) + row_number() OVER (ORDER BY user_key) AS INTEGER),
       'update' FROM u
"""


# ---------------------------------------------------------------- arrival order


def late_review_report(spark: SparkSession, folder: str, min_lateness_days: int = 30,
                       chunk_rows: int = 1 << 20) -> DataFrame:
    """Reviews that arrived far older than the newest review received before them.

    Arrival order is the order of rows in the log files (file, then row index).
    ``max_ts_before`` is the greatest ts among all earlier rows; a row is late
    when ``max_ts_before - ts`` exceeds ``min_lateness_days`` days.

    The running maximum is computed in chunks of ``chunk_rows`` consecutive
    rows: a window inside each chunk, plus the maximum of all earlier chunks
    from a table with one row per chunk.  No step sees the whole log in one task.
    """
    log = tables.review_log(spark, folder).select(
        "user_key", "item_key", "rating", "ts",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row_index"))
    chunked = log.withColumn("chunk", F.floor(F.col("row_index") / chunk_rows))
    within = Window.partitionBy("file", "chunk").orderBy("row_index") \
        .rowsBetween(Window.unboundedPreceding, -1)
    with_local = chunked.withColumn("local_max", F.max("ts").over(within))
    chunk_max = chunked.groupBy("file", "chunk").agg(F.max("ts").alias("chunk_max"))
    earlier = Window.orderBy("file", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("file", "chunk",
                              F.max("chunk_max").over(earlier).alias("prefix_max"))
    joined = with_local.join(prefix, ["file", "chunk"])
    before = F.greatest(F.col("local_max"), F.col("prefix_max"))
    lateness = before - F.col("ts")
    return (
        joined.where(lateness > F.lit(min_lateness_days * 86400))
        .select(
            "file", "row_index", "user_key", "item_key", "rating", "ts",
            before.alias("max_ts_before"),
            lateness.alias("lateness_seconds"),
            (lateness / F.lit(86400.0)).alias("lateness_days"),
        )
    )


# ---------------------------------------------------------------- sketches


def approx_distinct_reviewers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviewers per month from one sketch for each month; exact for small months."""
    log = tables.review_log(spark, folder).select(utc_month("ts").alias("month"), "user_key")
    return approx.approx_distinct_by(log, "month", "user_key", count_col="n_reviews", out="approx_reviewers")


def approx_heavy_items(spark: SparkSession, folder: str, support: float = 0.01,
                       error: float = 0.001) -> DataFrame:
    """Items with at least ``support`` of all reviews, counts within ``error`` of the total."""
    log = tables.review_log(spark, folder).select("item_key")
    return approx.heavy_hitters(log, "item_key", support=support, error=error,
                                out="est_reviews")
