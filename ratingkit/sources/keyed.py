"""Tables with one row per key that are kept up to date batch by batch.

Rows lie in buckets by a hash of their key.  Merging a batch writes new files for
the buckets that it touches, and then a list of the files that make up the table.
Readers follow the newest list, so they read each key once however many batches
came before, and a merge that stops half-way changes nothing for them.

::

    <root>/changes/<attempt>/                the batch as it came
    <root>/rows/<attempt>/bucket=<b>/        whole buckets after the merge
    <root>/versions/version=<n>/             (bucket, buckets, folder) of the table after batch n

A merge costs as much as the buckets it touches.  With keys all over the table that
is the whole table: prefer few large batches, and more buckets for larger tables.
Files of earlier versions stay, for readers that still use them;
:func:`unused_folders` lists those that the newest version no longer needs.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.sources import sinks

BUCKETS = 64
#: About how many rows one task merges and writes to one file.
ROWS_PER_FILE = 500_000
_VERSION = "bucket int, buckets int, folder string, version long"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_VERSION).parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _VERSION)


def _newest(spark: SparkSession, root: str, before: int | None = None) -> dict[int, tuple[int, str]]:
    """``{bucket: (number of buckets, folder)}`` of the newest version, or of the newest one before ``before``."""
    versions = _versions(spark, root)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.agg(F.max("version")).first()[0]
    # One row for each bucket.
    return {row.bucket: (row.buckets, row.folder) for row in versions.where(F.col("version") == newest).collect()}


def merge(changes: DataFrame, root: str, key: list[str], version: int, buckets: int = BUCKETS) -> None:
    """Put the rows of ``changes`` in place of those with the same ``key``, and add the others.

    ``changes`` holds each key once; a null is a key like any other.  ``version``
    numbers the batches upwards.  Merging a batch again replaces its first result.
    ``buckets`` counts for a new table only.
    """
    spark = changes.sparkSession
    table = _newest(spark, root, before=version)
    if table:
        buckets = next(iter(table.values()))[0]
    attempt = f"{version}-{uuid.uuid4().hex}"
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("bucket")
    # The batch may be costly to compute: it is written once and read twice.
    sinks.write_table(changes, f"{root}/changes/{attempt}")
    fresh = spark.read.schema(changes.schema).parquet(f"{root}/changes/{attempt}").select("*", bucket)
    touched = sorted(row.bucket for row in fresh.select("bucket").distinct().collect())
    rows, n_rows = fresh.withColumn("fresh", F.lit(1)), fresh.count()
    old = [f"{table[b][1]}/bucket={b}" for b in touched if b in table]
    if old:
        before = spark.read.schema(changes.schema).parquet(*(f"{root}/rows/{path}" for path in old))
        rows, n_rows = rows.unionByName(before.select("*", bucket, F.lit(0).alias("fresh"))), n_rows + before.count()
    values = [c for c in changes.columns if c not in key]
    # A task gets whole buckets, or pieces of large ones, and so writes few files.  Adaptive
    # execution would see to that too, but it is off where micro-batches are merged.
    pieces = math.ceil(n_rows / max(1, len(touched)) / ROWS_PER_FILE)
    dealt = rows.withColumn("piece", F.pmod(F.hash(*key), F.lit(max(1, pieces)))).repartition("bucket", "piece")
    merged = dealt.groupBy("bucket", "piece", *key).agg(F.max_by(F.struct(*values), "fresh").alias("row")).select("bucket", *key, "row.*")
    sinks.write_table(merged, f"{root}/rows/{attempt}", partition_by=["bucket"])
    table |= {b: (buckets, attempt) for b in touched}
    listed = spark.createDataFrame([(b, *place) for b, place in table.items()], "bucket int, buckets int, folder string")
    # A single file, so that a version is there as a whole or not at all.
    sinks.write_table(listed.coalesce(1), f"{root}/versions/version={version}")


def read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version of the table; no rows where nothing was merged yet."""
    paths = [f"{root}/rows/{folder}/bucket={bucket}" for bucket, (_, folder) in _newest(spark, root).items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def unused_folders(spark: SparkSession, root: str) -> DataFrame:
    """``(folder)``: bucket folders of earlier versions that the newest one does not use."""
    versions = _versions(spark, root)
    path = F.concat(F.lit(f"{root}/rows/"), "folder", F.lit("/bucket="), "bucket").alias("folder")
    newest = versions.agg(F.max("version").alias("version"))
    return versions.select(path).distinct().join(versions.join(newest, "version").select(path), "folder", "left_anti")
