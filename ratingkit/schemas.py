"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable across sources and prevents
a misnamed or retyped column from silently changing a job's meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

READERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

BOOKS = T.StructType(
    [
        T.StructField("isbn", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("image_url_s", T.StringType()),
        T.StructField("image_url_m", T.StringType()),
        T.StructField("image_url_l", T.StringType()),
    ]
)

BOOK_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

REVIEW_LOG = T.StructType(
    [
        T.StructField("user_key", T.StringType()),
        T.StructField("item_key", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

N_JOKES = 100

JOKE_RATINGS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("n_rated", T.IntegerType()),
    ]
    + [T.StructField(f"r{k}", T.DoubleType()) for k in range(1, N_JOKES + 1)]
)

ONBOARDING_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("joke_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

TABLES = {
    "readers": READERS,
    "books": BOOKS,
    "book_ratings": BOOK_RATINGS,
    "review_log": REVIEW_LOG,
    "joke_ratings": JOKE_RATINGS,
    "onboarding_ratings": ONBOARDING_RATINGS,
}
