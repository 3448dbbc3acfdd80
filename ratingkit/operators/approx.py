"""Approximate aggregates: distinct counts and heavy hitters, with Spark's built-in sketches.

A sketch has a fixed size, so the shuffle carries one per group and task
instead of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, key: str, log_entries: int = 14,
                       count_col: str = "n_rows", out: str = "approx_distinct") -> DataFrame:
    """Per ``group``: the row count and an estimate of the distinct non-null ``key`` count.

    A theta sketch keeps ``2 ** log_entries`` hashes: groups with fewer keys
    are counted exactly, larger ones with a standard error of about
    ``2 ** (-log_entries / 2)`` (0.8% by default).
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_col),
        F.expr(f"theta_sketch_estimate(theta_sketch_agg({key}, {log_entries}))").cast("long").alias(out))


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, error: float = 0.001,
                  out: str = "est_count") -> DataFrame:
    """Non-null keys holding at least ``support`` of all rows, with counts off by less than ``error``.

    No key with less than ``support - error`` of the rows is reported.  One
    pass: at most ``1 / (support - error)`` keys can hold that share, and the
    sketch tracks enough keys for half the allowed error.
    """
    most, tracked = int(1 / (support - error)) + 1, int(20 / error)
    found = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("top"))
    return (
        found.select("n", F.explode("top").alias("entry"))
        .where((F.col("entry.count") >= (support - error / 2) * F.col("n")) & F.col("entry.item").isNotNull())
        .select(F.col("entry.item").alias(key), F.col("entry.count").cast("long").alias(out))
    )
