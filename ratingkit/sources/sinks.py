"""Writing results.

Results are written as Parquet (the default) or CSV.  Writes replace the
target folder, so re-running a task or a whole job after a lost executor gives
the same files instead of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text files are kept to this many records, because one with quoted line breaks is read by one task.
RECORDS_PER_FILE = 1_000_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: a durable lineage cut."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def delimited(df: DataFrame, columns: Sequence[str], sep: str, quote_all: bool) -> Column:
    """The columns of a row as one text record.

    Text fields, or with ``quote_all`` all fields, stand in double quotes, with a
    backslash before each quote or backslash inside.  A missing value is ``NULL``.
    """
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        if quote_all or isinstance(df.schema[name].dataType, T.StringType):
            text = F.concat(F.lit('"'), F.regexp_replace(text, r'(["\\])', r"\\$1"), F.lit('"'))
        return F.coalesce(text, F.lit("NULL"))

    return F.concat_ws(sep, *map(field, columns))


def write_records(df: DataFrame, record: Column, path: str, header: str | None = None) -> str:
    """Write one text record per row of ``df``, each file headed by ``header``."""
    if header is not None:
        # The lower 33 bits of the id are the row's place in its partition, and so in its files.
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        first = place % RECORDS_PER_FILE == 0
        record = F.when(first, F.concat(F.lit(header + "\n"), record)).otherwise(record)
    df.select(record.alias("value")).write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    return path
