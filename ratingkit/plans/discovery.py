"""Editions of one work brought together, and first books for readers without a taste on record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit import storage
from ratingkit.functions.text import location_part, strip
from ratingkit.operators import catalogue, keys, prepare
from ratingkit.sources import sinks, tables


def title_key(title: str = "title") -> Column:
    """Titles that differ in case, outer white space or an escaped ``&`` have one key."""
    return F.lower(strip(F.replace(F.col(title), F.lit("&amp;"), F.lit("&"))))


def author_key(author: str = "author") -> Column:
    """Last name and first initial, the same for 'Ann Lee', 'LEE, Ann' and 'A. Lee'; null for a blank author."""
    name = strip(author)
    words = F.split(name, r"\s+")
    comma = F.instr(name, ",")
    last = F.when(comma > 0, strip(F.substring_index(name, ",", 1))).otherwise(F.element_at(words, -1))
    first = F.when(comma > 0, strip(F.substring(name, comma + 1, F.length(name)))).otherwise(F.element_at(words, 1))
    return F.when(name != "", F.struct(F.lower(last).alias("last"), F.lower(F.substring(first, 1, 1)).alias("initial")))


def book_editions_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per work with the ratings of all its editions.

    Isbns are editions of one work when title and author agree but for their
    spelling; a book without an author stands for itself.  Writes the table
    that leads from isbns to works.
    """
    base = out or storage.run_folder(spark, "book_editions_job")
    books = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title", "author"])
    keyed = books.select("isbn", "title", title_key().alias("title_key"), author_key().alias("author_key"))
    known = F.col("author_key").isNotNull() & F.col("title_key").isNotNull()
    firsts = keyed.where(known).groupBy("title_key", "author_key").agg(F.min("isbn").alias("work_isbn"))
    editions = keyed.where(known).join(firsts, ["title_key", "author_key"]).select("isbn", "work_isbn", "title") \
        .unionByName(keyed.where(~known).select("isbn", F.col("isbn").alias("work_isbn"), "title"))
    editions = sinks.write_and_reload(editions, f"{base}/isbn_works")
    works = editions.groupBy("work_isbn").agg(
        F.max(F.when(F.col("isbn") == F.col("work_isbn"), F.col("title"))).alias("title"), F.count(F.lit(1)).alias("n_editions"))
    ratings = prepare.explicit_ratings(tables.book_ratings(spark, folder)).join(editions.select("isbn", "work_isbn"), "isbn")
    # One row for each reader of a work first, so that no work's readers meet in one task.
    rated = ratings.groupBy("work_isbn", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")) \
        .groupBy("work_isbn").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.count("user_id").alias("readers"))
    return works.join(rated, "work_isbn", "left").select(
        "work_isbn", "title", "n_editions", F.coalesce("n", F.lit(0)).alias("n_explicit"),
        (F.col("total") / F.col("n")).alias("mean_explicit"), F.coalesce("readers", F.lit(0)).alias("n_readers"))


BOOK_EDITIONS_JOB_SQL = r"""
WITH b AS (SELECT DISTINCT isbn, title, author, trim(lower(replace(title, '&amp;', '&')), E' \t\n\r\f\x0b') AS tk,
                  trim(author, E' \t\n\r\f\x0b') AS a FROM books),
k AS (SELECT *, CASE WHEN contains(a, ',') THEN trim(split_part(a, ',', 1)) ELSE regexp_extract(a, '\S+$') END AS last,
             CASE WHEN contains(a, ',') THEN trim(substr(a, instr(a, ',') + 1)) ELSE a END AS first FROM b),
g AS (SELECT *, CASE WHEN a IS NULL OR a = '' THEN isbn ELSE tk || chr(1) || lower(last) || chr(1) || lower(substr(first, 1, 1)) END AS work FROM k),
w AS (SELECT isbn, title, min(isbn) OVER (PARTITION BY work, a IS NULL OR a = '') AS work_isbn FROM g),
r AS (SELECT work_isbn, count(*) AS n, avg(rating) AS m, count(DISTINCT user_id) AS u FROM book_ratings JOIN w USING (isbn)
      WHERE rating = floor(rating) AND rating BETWEEN 1 AND 10 GROUP BY 1)
SELECT work_isbn, any_value(title) FILTER (WHERE isbn = work_isbn) AS title, count(*) AS n_editions,
       coalesce(any_value(n), 0) AS n_explicit, any_value(m) AS mean_explicit, coalesce(any_value(u), 0) AS n_readers
FROM w LEFT JOIN r USING (work_isbn) GROUP BY work_isbn
"""


def first_books_job(spark: SparkSession, folder: str, k: int = 5, out: str | None = None) -> DataFrame:
    """``k`` books for every reader who has scored none yet, from what readers in their country like.

    A reader likes a book they rated above the mean of all explicit ratings.
    Books are ordered by likes in the country, then by all likes, then by isbn,
    and those the reader already has a row for are left out.  Where the country
    is unknown or has too few liked books, the books liked most overall follow.
    """
    base = out or storage.run_folder(spark, "first_books_job")
    ratings = tables.book_ratings(spark, folder)
    explicit = prepare.explicit_ratings(ratings)
    mean = explicit.agg(F.avg("rating")).first()[0]
    likes = sinks.write_and_reload(explicit.where(F.col("rating") > F.lit(mean)).select("user_id", "isbn").distinct(), f"{base}/likes")
    readers = tables.readers(spark, folder).select("user_id", F.coalesce(location_part("location", 2), F.lit("")).alias("country"))
    overall = likes.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_fans"))
    local = likes.join(readers.where("country != ''"), "user_id").groupBy("country", "isbn").agg(F.count(F.lit(1)).alias("n_country_fans"))
    # The list of no country holds the books liked overall.
    lists = local.join(overall, "isbn").unionByName(overall.withColumns({"country": F.lit(""), "n_country_fans": F.lit(0).cast("long")}))
    order = lists.select("country", "isbn", "n_country_fans", "n_fans", (-F.col("n_country_fans")).alias("a"), (-F.col("n_fans")).alias("b"))
    places = sinks.write_and_reload(keys.number_rows(order, ["country", "a", "b", "isbn"], "place").drop("a", "b"), f"{base}/lists")
    spans = places.groupBy("country").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))

    own = ratings.select("user_id", "isbn").distinct()
    new = readers.join(explicit.select("user_id").distinct(), "user_id", "left_anti")
    new = new.join(own.groupBy("user_id").agg(F.count(F.lit(1)).alias("m")), "user_id", "left")
    # Of a list, a reader needs as many places as are shown and one for each book they have.
    wanted = new.join(spans.where("country != ''"), "country", "left") \
        .select("user_id", "first", F.coalesce("size", F.lit(0)).alias("size"), (F.lit(k) + F.coalesce("m", F.lit(0))).alias("need"))
    near = wanted.where("size > 0").select("user_id", F.explode(F.expr("sequence(first, first + least(need, size) - 1)")).alias("place"))
    rest = spans.where("country = ''").select(F.col("first").alias("start"), F.col("size").alias("all")).first()
    if rest is None:
        return sinks.write_and_reload(spark.createDataFrame(
            [], "user_id long, rank int, isbn string, title string, n_country_fans long, n_fans long"), f"{base}/recommendations")
    more = F.sequence(F.lit(rest.start), F.lit(rest.start - 1) + F.least(F.col("need") + F.col("size"), F.lit(rest.all)))
    far = wanted.where("size < need").select("user_id", F.explode(more).alias("place"))
    candidates = near.union(far).join(places, "place").groupBy("user_id", "isbn") \
        .agg(F.max("n_country_fans").alias("n_country_fans"), F.max("n_fans").alias("n_fans")).join(own, ["user_id", "isbn"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("n_country_fans"), F.desc("n_fans"), "isbn")
    top = candidates.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title"])
    return sinks.write_and_reload(
        top.join(titles, "isbn", "left").select("user_id", "rank", "isbn", "title", "n_country_fans", "n_fans"), f"{base}/recommendations")


FIRST_BOOKS_JOB_SQL = r"""
WITH e AS (SELECT * FROM book_ratings WHERE rating = floor(rating) AND rating BETWEEN 1 AND 10),
l AS (SELECT DISTINCT user_id, isbn FROM e WHERE rating > (SELECT avg(rating) FROM e)),
c AS (SELECT user_id, nullif(nullif(trim(lower(split_part(location, ',', 3))), ''), 'n/a') AS country FROM readers),
f AS (SELECT isbn, count(*) AS n_fans FROM l GROUP BY 1),
n AS (SELECT country, isbn, count(*) AS n FROM l JOIN c USING (user_id) WHERE country IS NOT NULL GROUP BY 1, 2),
s AS (SELECT c.user_id, f.isbn, coalesce(n.n, 0) AS n_country_fans, n_fans
      FROM c CROSS JOIN f LEFT JOIN n ON n.country = c.country AND n.isbn = f.isbn
      WHERE c.user_id NOT IN (SELECT user_id FROM e)
        AND NOT EXISTS (SELECT 1 FROM book_ratings b WHERE b.user_id = c.user_id AND b.isbn = f.isbn)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_country_fans DESC, n_fans DESC, isbn) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, isbn, title, n_country_fans, n_fans
FROM r LEFT JOIN (SELECT DISTINCT isbn, title FROM books) USING (isbn) WHERE rank <= 5
"""
