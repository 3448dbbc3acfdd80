"""Projections, filters and reshaping of rating tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.functions.ratings import rating_kind, reject_reason

UNRATED = 99.0


def _rating_filter(rating: str, low: int, high: int):
    # Plain conjunction, so the null and range tests reach the Parquet scan
    # as pushed filters (row groups outside the range are skipped).
    r = F.col(rating)
    return r.isNotNull() & (r >= low) & (r <= high) & (r == F.floor(r))


def valid_ratings(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows whose rating is a whole number 0..10 (0 is implicit feedback)."""
    return df.where(_rating_filter(rating, 0, 10))


def explicit_ratings(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows whose rating is a whole number 1..10."""
    return df.where(_rating_filter(rating, 1, 10))


def tag_feedback(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Add ``kind`` ('implicit', 'explicit', or null for invalid) and ``reason``."""
    return df.withColumn("kind", rating_kind(rating)).withColumn("reason", reject_reason(rating))


def split_valid(df: DataFrame, rating: str = "rating") -> tuple[DataFrame, DataFrame]:
    """``(kept, rejects)`` of a tagged rating table (see :func:`tag_feedback`)."""
    tagged = tag_feedback(df, rating) if "reason" not in df.columns else df
    return tagged.where(F.col("reason").isNull()), tagged.where(F.col("reason").isNotNull())


def clean_missing(df: DataFrame, required: Sequence[str],
                  fill: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Fill optional fields and split off rows missing a required one."""
    filled = df.fillna(fill) if fill else df
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return filled.where(~missing), filled.where(missing)


def unpivot_ratings(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
                    item_col: str = "item_id", rating_col: str = "rating") -> DataFrame:
    """Wide to long: column ``value_cols[k]`` becomes item ``k + 1``.

    One row per cell, nulls included; combine with :func:`drop_unrated`.
    """
    cells = F.posexplode(F.array(*[F.col(c) for c in value_cols])).alias("__pos", rating_col)
    return df.select(*id_cols, cells).select(
        *id_cols,
        (F.col("__pos") + 1).cast("int").alias(item_col),
        F.col(rating_col),
    )


def drop_unrated(df: DataFrame, rating: str = "rating", sentinel: float = UNRATED) -> DataFrame:
    """Drop cells equal to the "not rated" sentinel or null; keeps 0 and negatives."""
    return df.where(F.col(rating).isNotNull() & (F.col(rating) != sentinel))


def shift_ratings(df: DataFrame, offset: float = 10.0, rating: str = "rating") -> DataFrame:
    """Move ratings onto another scale by adding ``offset`` (after dropping sentinels)."""
    return df.withColumn(rating, F.col(rating) + F.lit(offset))


def pair_fold(user: str, item: str, seed: int = 42, train_share: float = 0.7,
              labels: tuple[str, str] = ("train", "test")):
    """'train' or 'test' as a fixed function of ``seed`` and the pair.

    Hash-based, so it does not depend on partitioning, row order or run, and
    every row of a pair falls on the same side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(user), F.col(item)), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(round(train_share * 1_000_000))), F.lit(labels[0])) \
        .otherwise(F.lit(labels[1]))


def add_ratings(triples: DataFrame, extra: DataFrame) -> DataFrame:
    """Union extra ratings (for example a new user's) into a training set."""
    return triples.unionByName(extra)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 100,
            position: str = "position") -> DataFrame:
    """First ``n`` rows in ``order_by`` order with their 1-based position.

    ``orderBy().limit()`` plans as a distributed top-n (each task keeps ``n``
    rows), so only ``n`` rows per task reach the final merge.
    """
    first = df.orderBy(*order_by).limit(n)
    w = F.row_number().over(Window.orderBy(*order_by))
    return first.select(w.cast("int").alias(position), *df.columns)
