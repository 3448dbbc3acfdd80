"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratingkit.storage import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
