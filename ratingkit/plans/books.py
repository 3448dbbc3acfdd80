"""Reports and preparation jobs over book ratings, readers and the catalogue.

Every job is a function of ``(spark, folder)``: it reads the tables it needs
from ``folder`` with declared schemas and returns a DataFrame.  Jobs whose
purpose includes writing tables write them under a fresh run folder inside the
session's checkpoint folder and return the table read back.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables (as views named like the tables); tests compare the two.

Scale notes: per-reader reports aggregate ratings per ``user_id`` first and
join the one-row-per-reader result to the reader table, so the hot reader
(a few percent of all ratings) never meets a join; per-book reports aggregate
per isbn map-side before the shuffle and join titles to the aggregate only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit import storage
from ratingkit.functions.ratings import is_explicit_rating, rating_kind, reject_reason
from ratingkit.functions.text import is_isbn10_shaped
from ratingkit.operators import catalogue, keys, prepare
from ratingkit.sources import sinks, tables

VALID = "rating IS NOT NULL AND rating = floor(rating) AND rating BETWEEN 0 AND 10"
EXPLICIT = "rating IS NOT NULL AND rating = floor(rating) AND rating BETWEEN 1 AND 10"


def _explicit_value():
    return F.when(is_explicit_rating("rating"), F.col("rating"))


# ---------------------------------------------------------------- per book


def book_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated book: rating count, explicit count, readers, explicit mean, title."""
    ratings = prepare.valid_ratings(tables.book_ratings(spark, folder))
    stats = ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(_explicit_value()).alias("n_explicit"),
        F.countDistinct("user_id").alias("n_readers"),
        F.avg(_explicit_value()).alias("mean_explicit"),
    )
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title"])
    return stats.join(titles, "isbn", "left").select(
        "isbn", "title", "n_ratings", "n_explicit", "n_readers", "mean_explicit")


BOOK_POPULARITY_SQL = f"""
WITH v AS (SELECT * FROM book_ratings WHERE {VALID}),
     t AS (SELECT DISTINCT isbn, title FROM books)
SELECT v.isbn, t.title, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating >= 1) AS n_explicit,
       count(DISTINCT user_id) AS n_readers,
       avg(rating) FILTER (WHERE rating >= 1) AS mean_explicit
FROM v LEFT JOIN t ON v.isbn = t.isbn
GROUP BY v.isbn, t.title
"""


def top_rated_books(spark: SparkSession, folder: str, min_explicit: int = 20,
                    k: int = 10) -> DataFrame:
    """The ``k`` best books by explicit mean among books with enough explicit ratings."""
    ratings = prepare.explicit_ratings(tables.book_ratings(spark, folder))
    eligible = (
        ratings.groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n_explicit"), F.avg("rating").alias("mean_explicit"))
        .where(F.col("n_explicit") >= min_explicit)
    )
    order = [F.col("mean_explicit").desc(), F.col("n_explicit").desc(), F.col("isbn").asc()]
    best = eligible.orderBy(*order).limit(k)
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title"])
    ranked = best.join(titles, "isbn", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "isbn", "title", "n_explicit", "mean_explicit",
    )


TOP_RATED_BOOKS_SQL = f"""
WITH e AS (SELECT isbn, count(*) AS n_explicit, avg(rating) AS mean_explicit
           FROM book_ratings WHERE {EXPLICIT} GROUP BY isbn HAVING count(*) >= 20),
     r AS (SELECT *, row_number() OVER (ORDER BY mean_explicit DESC, n_explicit DESC, isbn) AS position
           FROM e)
SELECT CAST(position AS INTEGER) AS position, r.isbn, t.title, n_explicit, mean_explicit
FROM r LEFT JOIN (SELECT DISTINCT isbn, title FROM books) t ON r.isbn = t.isbn
WHERE position <= 10
"""


def uncatalogued_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Rated isbns that match no catalogue isbn exactly, with rating and reader counts."""
    ratings = tables.book_ratings(spark, folder)
    per_isbn = ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_readers"))
    known = catalogue.catalogue_isbns(tables.books(spark, folder))
    return per_isbn.join(known, "isbn", "left_anti")


UNCATALOGUED_ISBNS_SQL = """
SELECT isbn, count(*) AS n_ratings, count(DISTINCT user_id) AS n_readers
FROM book_ratings WHERE isbn NOT IN (SELECT isbn FROM books)
GROUP BY isbn
"""


def catalogue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of book ratings and review-log rows whose key is a catalogue isbn."""
    known = catalogue.catalogue_isbns(tables.books(spark, folder)).withColumn(
        "__hit", F.lit(True))

    def coverage(df: DataFrame, key: str, source: str) -> DataFrame:
        per_key = df.groupBy(F.col(key).alias("isbn")).agg(F.count(F.lit(1)).alias("n"))
        hit = F.coalesce(F.col("__hit"), F.lit(False))
        return per_key.join(known, "isbn", "left").agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_matched"),
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(hit).alias("n_matched_keys"),
        ).select(F.lit(source).alias("source"), "*")

    both = coverage(tables.book_ratings(spark, folder), "isbn", "book_ratings").unionByName(
        coverage(tables.review_log(spark, folder), "item_key", "review_log"))
    return both.select(
        "source",
        F.col("n_rows").cast("long"), F.col("n_matched").cast("long"),
        F.col("n_keys").cast("long"), F.col("n_matched_keys").cast("long"),
        F.try_divide(F.col("n_matched"), F.col("n_rows")).cast("double").alias("share_matched"),
    )


CATALOGUE_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT isbn FROM books),
     s AS (SELECT 'book_ratings' AS source, isbn AS key FROM book_ratings
           UNION ALL SELECT 'review_log', item_key FROM review_log)
SELECT source, count(*) AS n_rows, count(k.isbn) AS n_matched,
       count(DISTINCT key) AS n_keys, count(DISTINCT k.isbn) AS n_matched_keys,
       count(k.isbn) / count(*) AS share_matched
FROM s LEFT JOIN k ON s.key = k.isbn
GROUP BY source
"""


def cross_dataset_book_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued books with explicit ratings and rated reviews, with both means."""
    rated = prepare.explicit_ratings(tables.book_ratings(spark, folder)).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_explicit"), F.avg("rating").alias("mean_explicit"))
    reviews = tables.review_log(spark, folder).where(F.col("rating").isNotNull())
    reviewed = reviews.groupBy(F.col("item_key").alias("isbn")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_stars"))
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title"])
    return rated.join(reviewed, "isbn").join(titles, "isbn").select(
        "isbn", "title", "n_explicit", "mean_explicit", "n_reviews", "mean_stars")


CROSS_DATASET_BOOK_OVERLAP_SQL = f"""
WITH e AS (SELECT isbn, count(*) AS n_explicit, avg(rating) AS mean_explicit
           FROM book_ratings WHERE {EXPLICIT} GROUP BY isbn),
     r AS (SELECT item_key AS isbn, count(*) AS n_reviews, avg(rating) AS mean_stars
           FROM review_log WHERE rating IS NOT NULL GROUP BY item_key),
     t AS (SELECT DISTINCT isbn, title FROM books)
SELECT t.isbn, t.title, n_explicit, mean_explicit, n_reviews, mean_stars
FROM t JOIN e ON t.isbn = e.isbn JOIN r ON t.isbn = r.isbn
"""


# ---------------------------------------------------------------- per reader


def _per_reader(ratings: DataFrame) -> DataFrame:
    """One row per reader with valid ratings: counts and explicit sum."""
    return prepare.valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(_explicit_value()).alias("n_expl"),
        F.sum(_explicit_value()).alias("s_expl"),
    )


def _reader_groups(per_reader: DataFrame, group: str) -> DataFrame:
    return per_reader.groupBy(group).agg(
        F.sum("n").cast("long").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_readers"),
        F.sum("n_expl").cast("long").alias("n_explicit"),
        F.try_divide(F.sum("s_expl"), F.sum("n_expl")).cast("double").alias("mean_explicit"),
    )


def ratings_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rating volume, readers and explicit mean per reader country."""
    per_reader = _per_reader(tables.book_ratings(spark, folder))
    profiles = catalogue.reader_profiles(tables.readers(spark, folder)).select(
        "user_id", "country")
    return _reader_groups(per_reader.join(profiles, "user_id", "left"), "country").select(
        "country", "n_ratings", "n_readers", "n_explicit", "mean_explicit")


_COUNTRY_SQL = (
    "CASE WHEN lower(regexp_replace(split_part(location, ',', 3), '^\\s+|\\s+$', '', 'g'))"
    " IN ('', 'n/a') THEN NULL"
    " ELSE lower(regexp_replace(split_part(location, ',', 3), '^\\s+|\\s+$', '', 'g')) END"
)

RATINGS_BY_COUNTRY_SQL = f"""
WITH p AS (SELECT user_id, {_COUNTRY_SQL} AS country FROM readers)
SELECT country, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_readers,
       count(*) FILTER (WHERE rating >= 1) AS n_explicit,
       avg(rating) FILTER (WHERE rating >= 1) AS mean_explicit
FROM book_ratings r LEFT JOIN p ON r.user_id = p.user_id
WHERE {VALID}
GROUP BY country
"""


def ratings_by_age_band(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Rating volume and explicit mean per ten-year age band; unknown ages apart."""
    per_reader = _per_reader(tables.book_ratings(spark, folder))
    ages = catalogue.reader_profiles(tables.readers(spark, folder)).select(
        "user_id", (F.floor(F.col("age") / width) * width).cast("int").alias("band_start"))
    return _reader_groups(per_reader.join(ages, "user_id", "left"), "band_start").select(
        "band_start", "n_ratings", "n_readers", "n_explicit", "mean_explicit")


RATINGS_BY_AGE_BAND_SQL = f"""
WITH a AS (SELECT user_id, CASE WHEN age BETWEEN 1 AND 120
                                THEN CAST(10 * floor(age / 10) AS INTEGER) END AS band_start
           FROM readers)
SELECT band_start, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_readers,
       count(*) FILTER (WHERE rating >= 1) AS n_explicit,
       avg(rating) FILTER (WHERE rating >= 1) AS mean_explicit
FROM book_ratings r LEFT JOIN a ON r.user_id = a.user_id
WHERE {VALID}
GROUP BY band_start
"""


def reader_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Readers bucketed by their valid rating count on a doubling scale."""
    per_reader = _per_reader(tables.book_ratings(spark, folder))
    # Largest power of two <= n, exactly: one bit at the top of n's binary form.
    low = F.expr("shiftleft(CAST(1 AS BIGINT), length(bin(n)) - 1)")
    return per_reader.groupBy(low.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("n_readers"), F.sum("n").cast("long").alias("n_ratings"),
    ).select("bucket_low", (F.col("bucket_low") * 2 - 1).alias("bucket_high"),
             "n_readers", "n_ratings")


READER_ACTIVITY_HISTOGRAM_SQL = f"""
WITH c AS (SELECT user_id, count(*) AS c FROM book_ratings WHERE {VALID} GROUP BY user_id),
     b AS (SELECT c, CAST(1 AS BIGINT) << (length(bin(c)) - 1) AS bucket_low FROM c)
SELECT bucket_low, 2 * bucket_low - 1 AS bucket_high, count(*) AS n_readers,
       sum(c) AS n_ratings
FROM b GROUP BY bucket_low
"""


def feedback_kind_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Implicit against explicit ratings: volume, readers, books and mean."""
    ratings = prepare.valid_ratings(tables.book_ratings(spark, folder))
    return ratings.groupBy(rating_kind("rating").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_readers"),
        F.countDistinct("isbn").alias("n_books"),
        F.avg("rating").alias("mean_rating"),
    )


FEEDBACK_KIND_SUMMARY_SQL = f"""
SELECT CASE WHEN rating = 0 THEN 'implicit' ELSE 'explicit' END AS kind,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_readers,
       count(DISTINCT isbn) AS n_books, avg(rating) AS mean_rating
FROM book_ratings WHERE {VALID}
GROUP BY 1
"""


# ---------------------------------------------------------------- row-level jobs


def enriched_book_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every book rating with reader location and age and book title, author, year."""
    enriched = catalogue.enrich_ratings(tables.book_ratings(spark, folder),
                                        tables.readers(spark, folder), tables.books(spark, folder))
    return enriched.select(
        "user_id", "isbn", "rating", "location", "age", "title", "author", "year")


ENRICHED_BOOK_RATINGS_SQL = """
SELECT r.user_id, r.isbn, r.rating, u.location, u.age, b.title, b.author, b.year
FROM book_ratings r
LEFT JOIN readers u ON r.user_id = u.user_id
LEFT JOIN (SELECT DISTINCT isbn, title, author, year FROM books) b ON r.isbn = b.isbn
"""


def reader_book_ratings_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse reader-by-book matrix of explicit ratings, one cell per pair."""
    ratings = prepare.explicit_ratings(tables.book_ratings(spark, folder))
    return ratings.groupBy("user_id", "isbn").agg(
        F.avg("rating").alias("value"), F.count(F.lit(1)).alias("n_ratings"),
        F.min("rating").alias("min_value"), F.max("rating").alias("max_value"))


READER_BOOK_RATINGS_MATRIX_SQL = f"""
SELECT user_id, isbn, avg(rating) AS value, count(*) AS n_ratings,
       min(rating) AS min_value, max(rating) AS max_value
FROM book_ratings WHERE {EXPLICIT}
GROUP BY user_id, isbn
"""


def reader_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reader dimension: city, region, country from the location; plausible age."""
    return catalogue.reader_profiles(tables.readers(spark, folder))


def _part_sql(i: int) -> str:
    p = f"lower(regexp_replace(split_part(location, ',', {i}), '^\\s+|\\s+$', '', 'g'))"
    return (f"CASE WHEN location IS NULL OR len(string_split(location, ',')) < {i} "
            f"OR {p} IN ('', 'n/a') THEN NULL ELSE {p} END")


READER_PROFILES_SQL = f"""
SELECT user_id, {_part_sql(1)} AS city, {_part_sql(2)} AS region, {_part_sql(3)} AS country,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age
FROM readers
"""


def catalogue_clean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per isbn with a stripped title and unknown years as null; written out."""
    cleaned = catalogue.clean_catalogue(tables.books(spark, folder))
    path = out or storage.run_folder(spark, "catalogue_clean") + "/catalogue"
    return sinks.write_and_reload(cleaned, path)


CATALOGUE_CLEAN_SQL = """
SELECT DISTINCT isbn, regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title, author,
       CASE WHEN year <> 0 THEN year END AS year, publisher,
       image_url_s, image_url_m, image_url_l
FROM books
"""


def book_ratings_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tag every raw rating; write kept and rejected rows; return all rows tagged.

    The counts of kept and rejected rows are written next to the tables
    (``counts``), from the written tables rather than a second pass over the raw data.
    """
    base = out or storage.run_folder(spark, "book_ratings_ingest")
    tagged = prepare.tag_feedback(tables.book_ratings(spark, folder)).select(
        "user_id", "isbn", "rating", "kind", "reason")
    sinks.write_table(tagged, f"{base}/tagged", partition_by=None)
    written = spark.read.parquet(f"{base}/tagged")
    kept, rejects = prepare.split_valid(written)
    sinks.write_table(kept, f"{base}/kept")
    sinks.write_table(rejects, f"{base}/rejects")
    counts = written.agg(
        F.count_if(F.col("reason").isNull()).alias("n_kept"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))
    sinks.write_table(counts, f"{base}/counts")
    return written


BOOK_RATINGS_INGEST_SQL = """
SELECT user_id, isbn, rating,
       CASE WHEN rating IS NULL OR rating <> floor(rating) OR rating NOT BETWEEN 0 AND 10 THEN NULL
            WHEN rating = 0 THEN 'implicit' ELSE 'explicit' END AS kind,
       CASE WHEN rating IS NULL THEN 'rating_null'
            WHEN rating <> floor(rating) OR rating NOT BETWEEN 0 AND 10 THEN 'rating_out_of_range'
       END AS reason
FROM book_ratings
"""


def holdout_split(spark: SparkSession, folder: str, seed: int = 42, train_share: float = 0.7,
                  out: str | None = None) -> DataFrame:
    """Every valid rating with its fold, decided per (user_id, isbn) pair; both folds written."""
    ratings = prepare.valid_ratings(tables.book_ratings(spark, folder))
    folded = ratings.select(
        "user_id", "isbn", "rating",
        prepare.pair_fold("user_id", "isbn", seed, train_share).alias("fold"))
    path = out or storage.run_folder(spark, "holdout_split") + "/folds"
    sinks.write_table(folded, path, partition_by=["fold"])
    return spark.read.parquet(path).select("user_id", "isbn", "rating", "fold")


# ---------------------------------------------------------------- dictionaries


def isbn_dictionary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Dense ids 1..n for the distinct rated isbn strings; the table is written out."""
    dictionary = keys.build_dictionary(tables.book_ratings(spark, folder), "isbn", "item_id")
    path = out or storage.run_folder(spark, "isbn_dictionary") + "/isbn_dictionary"
    return sinks.write_and_reload(dictionary, path)


# Ids are the key's rank in sorted (binary string) order.
ISBN_DICTIONARY_SQL = """
SELECT isbn, CAST(row_number() OVER (ORDER BY isbn) AS INTEGER) AS item_id
FROM (SELECT DISTINCT isbn FROM book_ratings)
"""


def encode_book_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings with the catalogue id of their isbn; 0 for uncatalogued books."""
    ratings = prepare.valid_ratings(tables.book_ratings(spark, folder))
    dictionary = keys.build_dictionary(tables.books(spark, folder), "isbn", "item_id")
    encoded = keys.encode_ids(ratings, dictionary, "isbn", "item_id", default=0)
    return encoded.select("user_id", "isbn", "rating", "item_id",
                          (F.col("item_id") > 0).alias("catalogued"))


# ---------------------------------------------------------------- data quality


def book_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw rating value with its count, readers and books, and how it is treated.

    Null and out-of-range values appear with their reject reason, so the
    report shows at a glance how much of the dump is implicit, explicit or
    unusable.
    """
    ratings = tables.book_ratings(spark, folder)
    return ratings.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_readers"),
        F.countDistinct("isbn").alias("n_books"),
    ).select("rating", rating_kind("rating").alias("kind"),
             reject_reason("rating").alias("reason"),
             "n_ratings", "n_readers", "n_books")


BOOK_RATING_HISTOGRAM_SQL = """
SELECT rating,
       CASE WHEN rating IS NULL OR rating <> floor(rating) OR rating NOT BETWEEN 0 AND 10 THEN NULL
            WHEN rating = 0 THEN 'implicit' ELSE 'explicit' END AS kind,
       CASE WHEN rating IS NULL THEN 'rating_null'
            WHEN rating <> floor(rating) OR rating NOT BETWEEN 0 AND 10 THEN 'rating_out_of_range'
       END AS reason,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_readers, count(DISTINCT isbn) AS n_books
FROM book_ratings GROUP BY rating
"""


def isbn_repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rated isbn strings that are not ten-character ISBN keys, with a likely repair.

    The repair trims white space, drops trailing backslashes, upper-cases a
    final ``x`` and restores dropped leading zeros; ``repaired_catalogued``
    tells whether the repaired key is in the catalogue.  Nothing is changed
    in the ratings: the report is for deciding on a cleaning rule.
    """
    ratings = tables.book_ratings(spark, folder)
    per_isbn = ratings.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"),
                                          F.countDistinct("user_id").alias("n_readers"))
    bad = per_isbn.where(~is_isbn10_shaped("isbn"))
    trimmed = F.regexp_replace(F.regexp_replace("isbn", r"^\s+|\s+$", ""), r"\\+$", "")
    upper = F.upper(trimmed)
    repaired = F.when(upper.rlike(r"^[0-9]{1,9}[0-9X]$"), F.lpad(upper, 10, "0")).otherwise(upper)
    issue = (
        F.when(F.col("isbn").rlike(r"^\s|\s$"), F.lit("surrounding_space"))
        .when(F.col("isbn").rlike(r"\\$"), F.lit("trailing_backslash"))
        .when(F.col("isbn").rlike(r"^[0-9]{9}x$"), F.lit("lower_case_x"))
        .when(F.col("isbn").rlike(r"^[0-9]{1,9}[0-9X]$"), F.lit("leading_zeros_dropped"))
        .otherwise(F.lit("other"))
    )
    known = catalogue.catalogue_isbns(tables.books(spark, folder)) \
        .select(F.col("isbn").alias("repaired"), F.lit(True).alias("hit"))
    return bad.select("isbn", issue.alias("issue"), repaired.alias("repaired"),
                      "n_ratings", "n_readers") \
        .join(known, "repaired", "left") \
        .select("isbn", "issue", "repaired",
                F.coalesce("hit", F.lit(False)).alias("repaired_catalogued"),
                "n_ratings", "n_readers")


ISBN_REPAIR_CANDIDATES_SQL = r"""
WITH p AS (SELECT isbn, count(*) AS n_ratings, count(DISTINCT user_id) AS n_readers
           FROM book_ratings GROUP BY isbn),
     b AS (SELECT * FROM p WHERE NOT regexp_full_match(isbn, '[0-9]{9}[0-9X]')),
     r AS (SELECT *, upper(regexp_replace(regexp_replace(isbn, '^\s+|\s+$', '', 'g'), '\\+$', ''))
                   AS u FROM b)
SELECT isbn,
       CASE WHEN regexp_matches(isbn, '^\s|\s$') THEN 'surrounding_space'
            WHEN regexp_matches(isbn, '\\$') THEN 'trailing_backslash'
            WHEN regexp_full_match(isbn, '[0-9]{9}x') THEN 'lower_case_x'
            WHEN regexp_full_match(isbn, '[0-9]{1,9}[0-9X]') THEN 'leading_zeros_dropped'
            ELSE 'other' END AS issue,
       CASE WHEN regexp_full_match(u, '[0-9]{1,9}[0-9X]') THEN lpad(u, 10, '0') ELSE u END
         AS repaired,
       (CASE WHEN regexp_full_match(u, '[0-9]{1,9}[0-9X]') THEN lpad(u, 10, '0') ELSE u END)
         IN (SELECT isbn FROM books) AS repaired_catalogued,
       n_ratings, n_readers
FROM r
"""


def reader_rating_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Per reader: explicit mean against the mean of the books they rated.

    ``bias`` = the reader's explicit mean minus the average, over the same
    ratings, of each book's explicit mean across all readers: positive for
    generous readers, negative for harsh ones (the user term of a baseline
    predictor).  Book means are aggregated first and joined to the ratings
    by isbn; the per-reader step combines map-side.
    """
    explicit = prepare.explicit_ratings(tables.book_ratings(spark, folder)).select(
        "user_id", "isbn", "rating")
    book_means = explicit.groupBy("isbn").agg(F.avg("rating").alias("book_mean"))
    return explicit.join(book_means, "isbn").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_explicit"),
        F.avg("rating").alias("mean_explicit"),
        F.avg("book_mean").alias("mean_book_mean"),
    ).select("user_id", "n_explicit", "mean_explicit", "mean_book_mean",
             (F.col("mean_explicit") - F.col("mean_book_mean")).alias("bias"))


READER_RATING_BIAS_SQL = f"""
WITH e AS (SELECT user_id, isbn, rating FROM book_ratings WHERE {EXPLICIT}),
     b AS (SELECT isbn, avg(rating) AS book_mean FROM e GROUP BY isbn)
SELECT user_id, count(*) AS n_explicit, avg(rating) AS mean_explicit,
       avg(book_mean) AS mean_book_mean, avg(rating) - avg(book_mean) AS bias
FROM e JOIN b USING (isbn) GROUP BY user_id
"""


ENCODE_BOOK_RATINGS_SQL = f"""
WITH d AS (SELECT isbn, CAST(row_number() OVER (ORDER BY isbn) AS INTEGER) AS item_id
           FROM (SELECT DISTINCT isbn FROM books))
SELECT r.user_id, r.isbn, r.rating, CAST(coalesce(d.item_id, 0) AS INTEGER) AS item_id,
       coalesce(d.item_id, 0) > 0 AS catalogued
FROM book_ratings r LEFT JOIN d ON r.isbn = d.isbn
WHERE {VALID}
"""
