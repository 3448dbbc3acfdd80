"""Sparse rating matrices as coordinate tables.

A rating matrix is a table ``(i, j, value)`` with one row per filled cell; it is
never densified.  Its shape follows the coordinate-matrix convention: the
largest index plus one in each dimension, not the number of distinct indices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_matrix(triples: DataFrame, row: str = "user_id", col: str = "item_id",
                  value: str = "rating", order_by: Sequence[str] | None = None) -> DataFrame:
    """One cell per (row, col).

    With ``order_by`` the latest rating (greatest in ``order_by``) fills a cell
    that was rated several times; without it the cell holds the mean and the
    count, since nothing orders repeated ratings.
    """
    grouped = triples.groupBy(F.col(row).alias("i"), F.col(col).alias("j"))
    if order_by:
        return grouped.agg(F.max_by(value, F.struct(*order_by)).alias("value"),
                           F.count(F.lit(1)).alias("n_ratings"))
    return grouped.agg(F.avg(value).alias("value"), F.count(F.lit(1)).alias("n_ratings"))


def matrix_shape(matrix: DataFrame, n_cols_total: int | None = None) -> DataFrame:
    """``n_rows``, ``n_cols`` (largest index + 1), entries, filled rows and fill ratio.

    The fill ratio divides by ``filled rows * n_cols_total`` when the column
    count is known up front (for example a fixed item catalogue), else by
    ``filled rows * n_cols``.
    """
    width = F.lit(n_cols_total) if n_cols_total else (F.max("j") + 1)
    return matrix.agg(
        (F.max("i") + 1).cast("long").alias("n_rows"),
        (F.max("j") + 1).cast("long").alias("n_cols"),
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("i").alias("n_users"),
        F.try_divide(F.count(F.lit(1)), F.countDistinct("i") * width).cast("double")
        .alias("density"),
    )
