"""Running the package's Python functions on executors that do not have it installed."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import ratingkit

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        folder = os.path.dirname(os.path.abspath(ratingkit.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="ratingkit-package-"), "ratingkit-package")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder)))
        _sent.add(context.applicationId)


def map_batches(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` with this package at hand on the executors."""
    send_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)
