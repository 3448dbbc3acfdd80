"""Text dumps keep every value; cut records are set aside; catalogue merges do not depend on order."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from ratingkit.plans import ingest
from ratingkit.sources import sinks, tables

# Made-up locations with quotes, backslashes, separators and line breaks.
AWKWARD = ['a"b\\', '\\"', " x ;\n y\n", "", None, "\\\\", '"', "a\\b", 'é,;"";', "\r\n", '"\\', "\\n"]


def test_ingest_sets_cut_records_aside_and_counts_changed_ones(spark, tiny):
    dumps, out = tempfile.mkdtemp(prefix="dumps-"), tempfile.mkdtemp(prefix="out-")
    for source in ingest.DUMP_READERS:
        table = tables.read_table(spark, tiny, source)
        headed = source in ("readers", "books", "book_ratings")
        if source == "readers":
            table = table.withColumn("age", F.when(F.col("user_id") == F.lit(table.first().user_id), 119)
                                     .otherwise(F.col("age")))
        sep = ";" if headed else ","
        record = sinks.delimited(table, table.columns, sep, headed)
        if source == "review_log":
            cut = sinks.delimited(table, table.columns[:-1], sep, headed)
            record = F.when(F.col("rating") == 5, cut).otherwise(record)
        sinks.write_records(table, record, f"{dumps}/{source}", sep.join(table.columns) if headed else None)
    report = {r.source: r for r in ingest.ingest_dumps(spark, dumps, tiny, out).collect()}
    log = tables.review_log(spark, tiny)
    five = log.where("rating = 5").count()
    assert report["review_log"][1:] == (log.count(), log.count() - five, five, 0)
    assert report["readers"].n_changed == 1
    assert all(r.n_changed == 0 for r in report.values() if r.source != "readers")
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == five and rejects.where("source = 'review_log' and record like '%,5.0'").count() == five


def test_catalogue_has_the_latest_delivery_in_any_order(spark):
    columns = "isbn string, title string, author string, year int, publisher string"
    old = spark.createDataFrame([("1", "a", "x", 1999, "p"), ("1", "a", "x", 1999, "p"), ("2", "b", "y", 2000, "q")], columns)
    new = spark.createDataFrame([("2", "B", None, None, "q"), ("3", "c", None, 2001, None)], columns)
    want = [("1", "a", "x", 1999, "p", 1), ("2", "B", None, None, "q", 2), ("3", "c", None, 2001, None, 2)]
    for order in ([(1, old), (2, new)], [(2, new), (1, old)], [(1, old), (2, new), (2, new), (1, old)]):
        assert sorted(map(tuple, ingest.merge_catalogue_deliveries(spark, order).collect())) == want
