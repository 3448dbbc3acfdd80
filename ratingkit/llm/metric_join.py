"""Exact range join of vectors by cosine similarity, in cells around pivots.

On unit vectors a cosine is a distance, so the triangle inequality bounds where
partners can be.  Every vector belongs to the cell of its nearest pivot.  Its
partners lie within a fixed distance, so it is also copied to each cell whose
border is no farther away than that.  Then every cell finds the partners of its
own vectors alone.  Large cells are split into blocks of own vectors, past
which all vectors of the cell stream in batches; no pair is written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.components import components
from ratingkit.llm.tables import stored
from ratingkit.llm.workers import map_batches

#: Own vectors of a block; there is a pivot for as many vectors, up to MOST_PIVOTS.
BLOCK = 8192
MOST_PIVOTS = 1024
_BATCH = 2048


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes of doubles; null for vectors that have no direction."""
    for batch in batches:
        units = []
        for vector in batch.column("vector").to_pylist():
            values = np.array([math.nan if x is None else x for x in vector or []], np.float64)
            largest = np.abs(values).max() if len(values) else 0.0
            if largest > 0 and np.isfinite(largest):
                values = values / largest
                units.append((values / np.sqrt(values @ values)).tobytes())
            else:
                units.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _nearness(units: np.ndarray, size: int, pivots: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pivots for vectors of ``size`` bytes and the cosine to each; without any, all are in one cell."""
    centres = pivots.get(size, np.eye(1, size // 8))
    return centres, units @ centres.T


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        sizes = pc.binary_length(batch.column("unit")).to_numpy()
        for size in np.unique(sizes).tolist():
            yield size, batch.filter(pa.array(sizes == size))


def _cell_sizes(pivots: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in _by_size(batches):
            cells, counts = np.unique(_nearness(_matrix(part.column("unit")), size, pivots)[1].argmax(axis=1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), size)), pa.array(cells), pa.array(counts)], ["size", "cell", "own"])

    return run


def _cells(pivots: dict[int, np.ndarray], blocks: dict[tuple[int, int], int], reach: float):
    """Each vector once in its own cell (``own``) and once in every block of the cells in reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in _by_size(batches):
            centres, near = _nearness(_matrix(part.column("unit")), size, pivots)
            home, own = near.argmax(axis=1), np.arange(part.num_rows)
            between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
            # How far a vector is from the plane halfway to another pivot, times the distance of the two.
            inside = near.max(axis=1, keepdims=True) - near <= reach * between + 1e-9
            inside[own, home] = True
            rows, cells = np.nonzero(inside)
            split = np.array([blocks.get((size, cell), 1) for cell in range(len(centres))])
            times = split[cells]
            salts = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            mixed = (part.column("node").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            index = np.concatenate([own, np.repeat(rows, times)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(index), size, np.int32)),
                    pa.array(np.concatenate([home, np.repeat(cells, times)]).astype(np.int32)),
                    pa.array(np.concatenate([mixed.astype(np.int64) % split[home], salts]).astype(np.int32)),
                    pa.array(np.arange(len(index)) >= len(own)),
                    *part.select(["node", "copies", "unit"]).take(pa.array(index)).columns,
                ],
                ["size", "cell", "block", "passing", "node", "copies", "unit"],
            )

    return run


class _Block:
    """Own vectors of one block: how many partners each has found, and which are joined."""

    def __init__(self):
        self.nodes, self.units, self.edges = [], [], []
        self.matrix = None

    def start(self):
        self.node, self.matrix = np.concatenate(self.nodes), np.concatenate(self.units)
        self.narrow = self.matrix.astype(np.float32)
        self.found, self.label = np.zeros(len(self.node), np.int64), np.arange(len(self.node))

    def meet(self, node: np.ndarray, copies: np.ndarray, units: np.ndarray, least: float) -> None:
        if self.matrix is None:
            self.start()
        own, other = np.nonzero(self.narrow @ units.astype(np.float32).T >= least - 1e-4)
        exact = np.concatenate(
            [np.einsum("ij,ij->i", self.matrix[own[k : k + 100_000]], units[other[k : k + 100_000]]) for k in range(0, len(own), 100_000)] or [np.empty(0)]
        )
        own, other = own[exact >= least], other[exact >= least]
        np.add.at(self.found, own, copies[other])
        order = np.lexsort((own, other))
        own, other = own[order], other[order]
        starts = np.flatnonzero(np.diff(other, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(other)]):
            labels = self.label[own[start:end]]
            if (labels != labels[0]).any():
                self.label[np.isin(self.label, labels)] = labels.min()
        self.edges.append((node[other[starts]], self.node[own[starts]]))

    def result(self) -> pa.RecordBatch | None:
        if self.matrix is None:
            return None
        a = np.concatenate([self.node, *(x for x, _ in self.edges)])
        b = np.concatenate([self.node[self.label], *(x for _, x in self.edges)])
        found = np.concatenate([self.found, np.zeros(len(a) - len(self.node), np.int64)])
        used = (a != b) | (np.arange(len(a)) < len(self.node))
        return pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (a, b, found)], ["a", "b", "found"])


def _partners(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block = None, _Block()
        for whole in batches:
            keys = np.column_stack([whole.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4)])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), whole.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                for low in range(start, end, _BATCH):
                    batch = whole.slice(low, min(_BATCH, end - low))
                    if tuple(keys[low, :3]) != at:
                        if done := block.result():
                            yield done
                        at, block = tuple(keys[low, :3]), _Block()
                    node, units = batch.column("node").to_numpy(), _matrix(batch.column("unit"))
                    if not keys[low, 3]:
                        block.nodes.append(node)
                        block.units.append(units)
                    elif block.nodes:
                        block.meet(node, batch.column("copies").to_numpy(), units, least)
        if done := block.result():
            yield done

    return run


def linked_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Two vectors are linked if
    their cosine, in double precision, is at least ``least``; ``n_links`` counts
    a vector's links, ``component_id`` is the smallest id that it reaches and
    ``kept`` marks the vector with this id.  Null, empty and zero vectors, and
    those with null or non-finite components, link with nothing, nor do vectors
    of different lengths.  Rows that repeat a ``vec_id`` with another vector
    are one node for components, and count their links together.  A row without
    ``vec_id`` is linked with nothing and not kept.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    units = stored(rows.transform(map_batches, _units, "vec_id long, unit binary"), "metric-join-units")
    usable = units.filter("unit is not null and vec_id is not null")
    classes = stored(usable.groupBy("unit").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "metric-join-classes")

    count = classes.count()
    wanted = min(MOST_PIVOTS, math.ceil(count / BLOCK))
    chosen: dict[int, list[bytes]] = {}
    for row in classes.select("unit").orderBy(F.xxhash64("unit")).limit(wanted).collect():
        chosen.setdefault(len(row.unit), []).append(bytes(row.unit))
    pivots = {size: np.frombuffer(b"".join(own), np.float64).reshape(len(own), -1) for size, own in chosen.items()}
    sizes = classes.select("unit").transform(map_batches, _cell_sizes(pivots), "size long, cell long, own long").groupBy("size", "cell").agg(F.sum("own").alias("own"))
    blocks = {(row["size"], row["cell"]): math.ceil(row["own"] / BLOCK) for row in sizes.collect()}  # a row for each pivot

    cells = classes.select("node", "copies", "unit").transform(
        map_batches, _cells(pivots, blocks, math.sqrt(2 - 2 * least)),
        "size int, cell int, block int, passing boolean, node long, copies long, unit binary",
    )
    met = stored(
        cells.repartition("size", "cell", "block")
        .sortWithinPartitions("size", "cell", "block", "passing")
        .transform(map_batches, _partners(least), "a long, b long, found long"),
        "metric-join-links",
    )
    joined = components(met.select("a", "b"))
    found = met.groupBy(F.col("a").alias("node")).agg(F.sum("found").alias("found"))
    of_class = (
        classes.join(found, "node", "left")
        .join(joined, "node", "left")
        .select("unit", (F.col("found") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    return (
        units.join(of_class, "unit", "left")
        .withColumn("linked", F.col("vec_id").isNotNull())
        .select(
            "vec_id",
            F.when(F.col("linked"), F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("linked"), F.coalesce("component", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
