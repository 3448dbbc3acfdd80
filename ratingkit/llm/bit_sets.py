"""Sets of hashes as bit maps of one fixed size, which every task can hold.

A hash that was added is always found.  One that was not may be found too, the
more often the fuller the set, so a set may only spare work, never decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a set: 2 MB, whatever is added.
BITS = 1 << 24


def _place(value: Column) -> Column:
    # Spark counts the bits of a map from 1 on.
    return F.pmod(value, F.lit(BITS)) + 1


def hash_set(hashes: DataFrame) -> Column:
    """The set of the 64-bit numbers in the only column of ``hashes``, as a subquery for :func:`found`."""
    places = hashes.toDF("hash").select(_place(F.col("hash")).alias("place"))
    maps = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    return maps.agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("bits")).scalar()


def found(members: Column, value: Column) -> Column:
    """Whether the set may hold ``value``."""
    bits, bit = F.element_at(members, F.bitmap_bucket_number(_place(value))), F.bitmap_bit_position(_place(value))
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
