"""Keyed tables against a dictionary that takes the same batches."""

from __future__ import annotations

import random

import pytest

from ratingkit.sources import keyed, sinks

SCHEMA = "id long, part string, value double, note string"


def _as_dict(df):
    rows = df.collect()
    table = {(r.id, r.part): (r.value, r.note) for r in rows}
    assert len(table) == len(rows)
    return table


def _batch(draw, size):
    """Made-up rows with null keys and null values among them."""
    keys = {(draw.choice([None, *range(40)]), draw.choice(["a", "b", None])) for _ in range(size)}
    return {key: (draw.choice([None, draw.random()]), draw.choice(["x", None])) for key in keys}


def _frame(spark, batch):
    return spark.createDataFrame([(*key, *row) for key, row in batch.items()], SCHEMA)


def test_merged_batches_equal_a_dictionary(spark, tmp_path):
    draw, root, expected = random.Random(2), str(tmp_path), {}
    assert _as_dict(keyed.read(spark, root, SCHEMA)) == {}
    for version, size in enumerate([30, 0, 3, 40]):
        batch = _batch(draw, size)
        keyed.merge(_frame(spark, batch), root, ["id", "part"], version, buckets=8 if version == 0 else 5)
        expected |= batch
        assert _as_dict(keyed.read(spark, root, SCHEMA)) == expected


def test_each_bucket_is_one_file_without_adaptive_execution(spark, tmp_path):
    rows = {(i, "a"): (float(i), "x") for i in range(400)}
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        keyed.merge(_frame(spark, rows), str(tmp_path), ["id", "part"], 0, buckets=16)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    table = keyed.read(spark, str(tmp_path), SCHEMA)
    assert len(table.inputFiles()) == 16 and _as_dict(table) == rows


def test_large_buckets_are_split_over_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_FILE", 50)
    rows = {(i, "a"): (float(i), "x") for i in range(400)}
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        keyed.merge(_frame(spark, rows), str(tmp_path), ["id", "part"], 0, buckets=1)
        keyed.merge(_frame(spark, {(7, "a"): (-1.0, "y")}), str(tmp_path), ["id", "part"], 1)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    table = keyed.read(spark, str(tmp_path), SCHEMA)
    assert len(table.inputFiles()) > 1 and _as_dict(table) == rows | {(7, "a"): (-1.0, "y")}


def test_only_touched_buckets_are_written_and_each_is_read_once(spark, tmp_path):
    root = str(tmp_path)
    rows = {(i, "a"): (float(i), "x") for i in range(200)}
    keyed.merge(_frame(spark, rows), root, ["id", "part"], 0, buckets=16)
    before = set(keyed.read(spark, root, SCHEMA).inputFiles())
    for version in range(1, 4):
        keyed.merge(_frame(spark, {(7, "a"): (float(-version), "y")}), root, ["id", "part"], version)
    after = keyed.read(spark, root, SCHEMA)
    assert len(before - set(after.inputFiles())) == 1 and len(after.inputFiles()) == 16
    assert _as_dict(after) == rows | {(7, "a"): (-3.0, "y")}
    unused = [row.folder for row in keyed.unused_folders(spark, root).collect()]
    assert len(unused) == 3 and not any(folder in file for folder in unused for file in after.inputFiles())


@pytest.mark.parametrize("stops_at", ["rows", "versions"])
def test_a_stopped_merge_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch, stops_at):
    root, first, second = str(tmp_path), {(1, "a"): (1.0, "x"), (2, "a"): (2.0, "x")}, {(1, "a"): (5.0, "y"), (3, "b"): (3.0, "y")}
    keyed.merge(_frame(spark, first), root, ["id", "part"], 0)
    write = sinks.write_table

    def stop(df, path, **options):
        if f"/{stops_at}/" in path:
            raise InterruptedError
        return write(df, path, **options)

    monkeypatch.setattr(sinks, "write_table", stop)
    with pytest.raises(InterruptedError):
        keyed.merge(_frame(spark, second), root, ["id", "part"], 1)
    assert _as_dict(keyed.read(spark, root, SCHEMA)) == first
    monkeypatch.undo()
    for _ in range(2):  # The batch comes again, and once more after it was merged.
        keyed.merge(_frame(spark, second), root, ["id", "part"], 1)
        assert _as_dict(keyed.read(spark, root, SCHEMA)) == first | second
