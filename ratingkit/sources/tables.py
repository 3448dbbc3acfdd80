"""Parquet tables with declared schemas.

A folder holds one Parquet file (or directory) per table, named
``<table>.parquet``.  Every reader declares its schema, so column pruning and
filters reach the scan and a changed column type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingkit import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def readers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readers")


def books(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "books")


def book_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_ratings")


def review_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_log")


def joke_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "joke_ratings")


def onboarding_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "onboarding_ratings")
