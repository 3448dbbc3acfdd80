"""Joke-matrix jobs against SQL; numbering independent of partitioning."""

from __future__ import annotations

import math

import pytest

from ratingkit.operators import keys
from tests.oracle import run_sql


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_numbering_does_not_depend_on_partitioning(spark, odd, parts):
    lines = spark.read.parquet(f"{odd}/joke_ratings.parquet").select("source_file", "line_no")
    shuffled = lines.repartition(parts)
    got = keys.number_rows(shuffled, ["source_file", "line_no"], "user_id", num_partitions=parts)
    want = run_sql(odd, """SELECT source_file, line_no,
        row_number() OVER (ORDER BY source_file, line_no) AS user_id FROM joke_ratings""")
    g = {(a, b): c for a, b, c in got.toPandas().itertuples(index=False)}
    w = {(a, b): c for a, b, c in want.itertuples(index=False)}
    assert g == w
