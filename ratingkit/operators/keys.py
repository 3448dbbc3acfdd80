"""Dense integer ids for string keys, and lookups through them.

Factor models need small integer ids, while the raw keys are strings (ISBNs,
reviewer accounts) or 64-bit numbers.  A dictionary maps each distinct key to
an id in ``1..n``; 0 is reserved for "unknown".

Numbering is the rank of the key in sorted order, so the same input always
gives the same ids, whatever its partitioning.  It is computed without a
single-partition window:

1. range-partition the rows by the key and sort inside each partition;
2. checkpoint, so partition boundaries stay fixed for the next steps;
3. count rows per partition (one small row per partition) and turn the counts
   into running offsets;
4. id = offset of the partition + position inside the partition + 1.

Only the per-partition counts (bounded by the partition count) are
broadcast.  Dictionaries themselves are joined with ordinary equi-joins, so the
optimizer broadcasts them only when their measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.storage import materialize

_PID = "__pid"
_POS = "__pos"
_OFFSET = "__offset"
_N = "__n"

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number inside the partition in the lower 33 bits.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, order_by: Sequence[str], out: str = "row_id",
                num_partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order_by`` order.

    The rows must be unique in ``order_by`` for the numbering to be
    deterministic.  The result is backed by a checkpoint.
    """
    # Without an explicit count, adaptive execution sizes the range partitions;
    # it only merges neighbouring ranges, so key order across partitions holds.
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions \
        else df.repartitionByRange(*order_by)
    ordered = ranged.sortWithinPartitions(*order_by)
    fixed = materialize(ordered)
    located = fixed.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT)
        ).alias(_POS),
    )
    # One row per non-empty partition: its running offset.
    offsets = located.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N)).select(
        _PID,
        F.coalesce(
            F.sum(_N).over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return located.join(F.broadcast(offsets), _PID).select(
        *[F.col(c) for c in df.columns],
        (F.col(_OFFSET) + F.col(_POS) + F.lit(start)).alias(out),
    )


def build_dictionary(df: DataFrame, key: str | Sequence[str], id_col: str = "id",
                     num_partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null key with a dense int id in ``1..n``."""
    keys = [key] if isinstance(key, str) else list(key)
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    distinct = df.select(*keys).where(present).distinct()
    numbered = number_rows(distinct, keys, id_col, num_partitions)
    return numbered.withColumn(id_col, F.col(id_col).cast("int"))


def extend_dictionary(stored: DataFrame, df: DataFrame, key: str, id_col: str = "id",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ids for keys of ``df`` missing from ``stored``; issued ids never change.

    New keys get ``max(stored id) + 1 ...`` in sorted key order.  Returns the
    new entries only; the full dictionary is ``stored.unionByName(result)``.
    """
    fresh = (
        df.select(key).where(F.col(key).isNotNull()).distinct()
        .join(stored.select(key), key, "left_anti")
    )
    top = stored.agg(F.max(id_col).alias("m")).first()["m"] or 0
    numbered = number_rows(fresh, [key], id_col, num_partitions, start=int(top) + 1)
    return numbered.withColumn(id_col, F.col(id_col).cast("int"))


def encode_ids(df: DataFrame, dictionary: DataFrame, key: str, id_col: str = "id",
               default: int | None = None, strict: bool = False,
               dict_key: str | None = None) -> DataFrame:
    """Attach ``id_col`` from ``dictionary`` by exact key match.

    ``default`` replaces the id of unknown keys (0 means unknown); ``strict``
    fails the job on an unknown key instead.  Rows are never dropped.
    """
    dk = dict_key or key
    d = dictionary.select(F.col(dk).alias("__k"), F.col(id_col).alias("__id"))
    joined = df.join(d, df[key] == d["__k"], "left").drop("__k")
    ident: Column = F.col("__id")
    if strict:
        ident = F.when(ident.isNull(), F.raise_error(
            F.concat(F.lit(f"unknown {key}: "), F.col(key).cast("string"))
        )).otherwise(ident)
    elif default is not None:
        ident = F.coalesce(ident, F.lit(default))
    return joined.withColumn(id_col, ident.cast("int")).drop("__id")


def decode_ids(df: DataFrame, dictionary: DataFrame, id_col: str, key: str,
               out: str | None = None) -> DataFrame:
    """Replace an id column by its key from ``dictionary`` (left join)."""
    d = dictionary.select(F.col(id_col).alias("__id"), F.col(key).alias(out or key))
    return df.join(d, df[id_col] == d["__id"], "left").drop("__id")


def unmatched_keys(df: DataFrame, dictionary: DataFrame, key: str,
                   dict_key: str | None = None) -> DataFrame:
    """Keys of ``df`` absent from ``dictionary``, with their row counts."""
    d = dictionary.select(F.col(dict_key or key).alias(key)).distinct()
    return df.join(d, key, "left_anti").groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def lookup_table(df: DataFrame, key: str, values: Sequence[str],
                 order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key; among duplicates, the row greatest in ``order_by`` wins.

    Without ``order_by`` the duplicates must be identical (catalogue dump
    lines), and any one of them is kept.
    """
    if not order_by:
        return df.select(key, *values).dropDuplicates([key])
    picked = F.max_by(F.struct(*values), F.struct(*order_by)).alias("__v")
    return df.groupBy(key).agg(picked).select(key, "__v.*")
