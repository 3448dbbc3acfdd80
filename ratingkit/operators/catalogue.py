"""Catalogue and reader dimensions built from the raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.text import location_part, plausible_age, strip
from ratingkit.operators import keys

BOOK_COLUMNS = ["isbn", "title", "author", "year", "publisher",
                "image_url_s", "image_url_m", "image_url_l"]


def distinct_books(books: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per isbn.

    Repeated dump lines of an isbn are identical, so de-duplicating whole rows
    leaves one row per isbn.  It is a hash aggregation on the selected
    columns, combined map-side before the shuffle.
    """
    cols = columns or BOOK_COLUMNS
    if "isbn" not in cols:
        cols = ["isbn"] + list(cols)
    return books.select(*cols).distinct()


def catalogue_isbns(books: DataFrame) -> DataFrame:
    """Distinct catalogue keys."""
    return books.select("isbn").distinct()


def clean_catalogue(books: DataFrame) -> DataFrame:
    """One row per isbn, title stripped of surrounding white space, year 0 as null."""
    return distinct_books(books).select(
        "isbn",
        strip("title").alias("title"),
        "author",
        F.when(F.col("year") != 0, F.col("year")).alias("year"),
        "publisher", "image_url_s", "image_url_m", "image_url_l",
    )


def merge_delivery(stored: DataFrame | None, delivery: DataFrame, number: int) -> DataFrame:
    """``stored`` with the rows of catalogue delivery ``number``; per isbn the latest delivery's row wins whole."""
    values = ["title", "author", "year", "publisher"]
    rows = delivery.select("isbn", *values, F.lit(number).cast("int").alias("delivery"))
    rows = rows if stored is None else stored.unionByName(rows)
    return keys.lookup_table(rows, "isbn", [*values, "delivery"], order_by=["delivery"])


def reader_profiles(readers: DataFrame) -> DataFrame:
    """Reader dimension: city, region and country from the location, plausible age."""
    return readers.select(
        "user_id",
        location_part("location", 0).alias("city"),
        location_part("location", 1).alias("region"),
        location_part("location", 2).alias("country"),
        plausible_age("age").alias("age"),
    )


def recommended_titles(recs: DataFrame, dictionary: DataFrame, books: DataFrame,
                       id_col: str = "item_id") -> DataFrame:
    """Titles of recommended item ids, keeping rank and score.

    ``recs`` has ``id_col`` (plus rank and score); the dictionary maps
    ``isbn`` to ``id_col``.  Items missing from the catalogue keep a null title
    instead of disappearing from the list.
    """
    titles = distinct_books(books, ["isbn", "title"])
    return recs.join(dictionary.select("isbn", id_col), id_col, "left") \
        .join(titles, "isbn", "left")


def enrich_ratings(ratings: DataFrame, readers: DataFrame, books: DataFrame,
                   reader_columns: list[str] | None = None,
                   book_columns: list[str] | None = None) -> DataFrame:
    """Ratings with reader and book attributes attached; no rating is dropped
    or multiplied (repeated catalogue lines count once)."""
    r = readers.select("user_id", *(reader_columns or ["location", "age"]))
    b = distinct_books(books, ["isbn"] + list(book_columns or ["title", "author", "year"]))
    return ratings.join(r, "user_id", "left").join(b, "isbn", "left")
