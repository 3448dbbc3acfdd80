"""Readers round-trip through the delimited dumps; dictionaries are dense and stable."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratingkit import schemas
from ratingkit.operators import catalogue, keys, matrix, prepare
from ratingkit.plans import books
from ratingkit.sources import sinks, tables
from tests.oracle import assert_matches_sql, assert_same, run_sql


def _write_lines(lines: list[str], encoding: str = "ISO-8859-1") -> str:
    folder = tempfile.mkdtemp(prefix="dump-")
    path = os.path.join(folder, "dump.csv")
    with open(path, "w", encoding=encoding) as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_parquet_round_trip_of_a_table(spark, tiny):
    df = tables.book_ratings(spark, tiny)
    out = tempfile.mkdtemp(prefix="sink-") + "/ratings"
    back = sinks.write_and_reload(df, out)
    assert_same(back, df.toPandas())
    csv_out = tempfile.mkdtemp(prefix="sink-") + "/ratings_csv"
    sinks.write_table(df, csv_out, fmt="csv")
    again = spark.read.schema(schemas.BOOK_RATINGS).option("header", True).csv(csv_out)
    assert_same(again, df.toPandas())


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_isbn_dictionary_is_dense_and_independent_of_partitioning(spark, odd, parts):
    ratings = tables.book_ratings(spark, odd).repartition(parts)
    d = keys.build_dictionary(ratings, "isbn", "item_id", num_partitions=parts).toPandas()
    want = run_sql(odd, "SELECT DISTINCT isbn FROM book_ratings")
    assert sorted(d.item_id) == list(range(1, len(want) + 1))
    assert set(d.isbn) == set(want.isbn)
    # Ids follow the sorted key order, so every partitioning gives the same ids.
    assert list(d.sort_values("isbn").item_id) == list(range(1, len(want) + 1))


def test_isbn_dictionary_job_and_encoding(spark, odd):
    d = books.isbn_dictionary(spark, odd).toPandas()
    assert d.isbn.is_unique and sorted(d.item_id) == list(range(1, len(d) + 1))
    enc = books.encode_book_ratings(spark, odd).toPandas()
    valid = run_sql(odd, f"SELECT count(*) AS n FROM book_ratings WHERE {books.VALID}").n[0]
    assert len(enc) == valid
    known = set(run_sql(odd, "SELECT DISTINCT isbn FROM books").isbn)
    assert ((enc.item_id > 0) == enc.isbn.isin(known)).all()
    assert (enc.catalogued == (enc.item_id > 0)).all()
    per_isbn = enc[enc.item_id > 0].groupby("isbn").item_id.nunique()
    assert (per_isbn == 1).all()
    assert enc[enc.item_id > 0].groupby("item_id").isbn.nunique().max() == 1


def test_three_isbn_spellings_are_three_keys(spark):
    df = spark.createDataFrame([("000000001X",), ("0000000012",), ("12",), ("12",)], "isbn string")
    d = keys.build_dictionary(df, "isbn", "item_id").collect()
    assert sorted(r.item_id for r in d) == [1, 2, 3]


def test_strict_encoding_fails_on_unknown_key(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    d = spark.createDataFrame([("a", 1)], "k string, id int")
    with pytest.raises(Exception):
        keys.encode_ids(df, d, "k", strict=True).collect()
    out = keys.encode_ids(df, d, "k", default=0).orderBy("k").collect()
    assert [r.id for r in out] == [1, 0]
    assert keys.unmatched_keys(df, d, "k").collect()[0].k == "b"
    assert keys.decode_ids(d, d.withColumnRenamed("k", "key"), "id", "key").first().key == "a"


def test_lookup_table_keeps_the_latest_duplicate(spark):
    df = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (2, "z", 1)], "k int, v string, t int")
    got = {r.k: r.v for r in keys.lookup_table(df, "k", ["v"], ["t"]).collect()}
    assert got == {1: "y", 2: "z"}


def test_holdout_split_is_by_pair_and_reproducible(spark, small):
    a = books.holdout_split(spark, small).toPandas()
    b = books.holdout_split(spark, small, out=None).toPandas()
    valid = run_sql(small, f"SELECT count(*) AS n FROM book_ratings WHERE {books.VALID}").n[0]
    assert len(a) == valid
    assert (a.groupby(["user_id", "isbn"]).fold.nunique() == 1).all()
    key = ["user_id", "isbn"]
    fa = a.drop_duplicates(key).set_index(key).fold
    fb = b.drop_duplicates(key).set_index(key).fold
    assert fa.sort_index().equals(fb.sort_index())
    share = (fa == "train").mean()
    assert abs(share - 0.7) < 0.02
    reparted = tables.book_ratings(spark, small).repartition(5)
    again = prepare.valid_ratings(reparted).select(
        "user_id", "isbn", prepare.pair_fold("user_id", "isbn").alias("fold")).toPandas()
    assert again.drop_duplicates(key).set_index(key).fold.sort_index().equals(fa.sort_index())


def test_pair_split_share_on_many_pairs(spark):
    pairs = spark.range(200_000).select(F.col("id").alias("u"), (F.col("id") % 977).alias("i"))
    share = pairs.select(prepare.pair_fold("u", "i").alias("f")) \
        .agg(F.avg((F.col("f") == "train").cast("double"))).first()[0]
    assert abs(share - 0.7) < 0.01


def test_recommended_titles_keep_uncatalogued_items(spark, tiny):
    d = keys.build_dictionary(tables.book_ratings(spark, tiny), "isbn", "item_id")
    recs = d.limit(20).select("item_id", F.lit(1).alias("rank"))
    out = catalogue.recommended_titles(recs, d, tables.books(spark, tiny))
    assert out.count() == 20


def test_clean_missing_splits_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, "x", 3), (None, "y", 4)],
                               "user_id long, location string, age int")
    kept, missing = prepare.clean_missing(df, ["user_id"], fill={"location": "unknown"})
    assert kept.count() == 2 and missing.count() == 1
    assert kept.where("location = 'unknown'").count() == 1


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_dictionaries_follow_sorted_key_order(spark, request, which):
    from ratingkit.plans import reviews
    folder = request.getfixturevalue(which)
    assert_matches_sql(books.isbn_dictionary(spark, folder), folder, books.ISBN_DICTIONARY_SQL)
    assert_matches_sql(books.encode_book_ratings(spark, folder), folder,
                       books.ENCODE_BOOK_RATINGS_SQL)
    assert_matches_sql(reviews.review_key_dictionary(spark, folder), folder,
                       reviews.REVIEW_KEY_DICTIONARY_SQL)
    assert_matches_sql(reviews.key_dictionary_refresh(spark, folder), folder,
                       reviews.KEY_DICTIONARY_REFRESH_SQL)
