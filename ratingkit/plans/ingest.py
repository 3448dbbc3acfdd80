"""Loading deliveries of raw files: text dumps of all tables, and successive catalogues."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import storage
from ratingkit.operators import catalogue
from ratingkit.sources import sinks, tables, text

# How each table's dump is read.
DUMP_READERS = {
    "readers": text.read_users,
    "books": text.read_books,
    "book_ratings": text.read_ratings,
    "review_log": text.read_reviews,
    "joke_ratings": text.read_joke_lines,
}


def ingest_dumps(spark: SparkSession, dumps: str, folder: str, out: str | None = None) -> DataFrame:
    """Load the text dumps ``<dumps>/<table>`` and reconcile them with the tables in ``folder``.

    Dumps are UTF-8, with backslashes before quotes inside fields.  Records that
    fit their table's schema are written as ``<out>/<table>.parquet``; the others
    go to ``<out>/rejects`` with their source and raw text.  Per source:
    ``n_records``, ``n_kept``, ``n_rejected``, and ``n_changed``, the kept records
    that the table does not hold in exactly this form (as often).
    """
    base = out or storage.run_folder(spark, "ingest_dumps")
    reports = []
    for source, read in DUMP_READERS.items():
        dump = read(spark, f"{dumps}/{source}", encoding="UTF-8", escape="\\", multi_line=True)
        parsed, rejected = text.split_lines(dump)
        kept = sinks.write_and_reload(parsed, f"{base}/{source}.parquet")
        rejected = sinks.write_and_reload(
            rejected.select(F.col(text.CORRUPT).alias("record")), f"{base}/rejects/source={source}")
        changed = kept.exceptAll(tables.read_table(spark, folder, source))
        outcomes = {"kept": kept, "rejected": rejected, "changed": changed}
        rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("outcome")) for name, df in outcomes.items()])
        reports.append(rows.agg(
            F.count_if(F.col("outcome") != "changed").alias("n_records"),
            *[F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in outcomes],
        ).select(F.lit(source).alias("source"), "*"))
    return sinks.write_and_reload(reduce(DataFrame.unionByName, reports), f"{base}/report")


def merge_catalogue_deliveries(spark: SparkSession, deliveries: Iterable[tuple[int, DataFrame]],
                               out: str | None = None) -> DataFrame:
    """Merge numbered catalogue deliveries, one after another, into a stored catalogue.

    Every isbn has the row of the latest delivery that lists it, whatever the
    order of merging and however often a delivery is merged.  Each merge writes
    a new version, so a merge that fails leaves the version before it usable.
    """
    base = out or storage.run_folder(spark, "merge_catalogue_deliveries")
    stored = None
    for version, (number, delivery) in enumerate(deliveries):
        stored = sinks.write_and_reload(
            catalogue.merge_delivery(stored, delivery, number), f"{base}/version={version}")
    if stored is None:
        raise ValueError("no delivery to merge")
    return stored
