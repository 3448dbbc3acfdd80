"""Resharding a corpus by minimum-cost flow: equal row counts for the fewest bytes moved.

The rows of each old shard lie in a few blocks.  The flow goes from the blocks
to the new shards, whose capacities are their row counts.  A row that stays
costs nothing, one that moves costs the mean size of its block.  Only blocks
with rows that move are written again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.tables import stored
from ratingkit.storage import run_folder

BLOCKS = 8
_SCHEMA = "doc_id long, text string, size long, shard int, block int"
_COST_UNIT = 1000  # costs are whole thousandths of a byte


class Piece(NamedTuple):
    """The rows ``first`` to ``last`` (exclusive) of a block that move to the shard ``to``."""

    shard: int
    block: int
    first: int
    last: int
    to: int


def cheapest_flow(arcs: list[tuple[object, object, int, int]], source: object, sink: object) -> list[int]:
    """The flow on each arc ``(from, to, capacity, cost)`` of a largest flow at the least cost.

    Augments along cheapest paths, found by relaxing all arcs (costs may be
    negative, cycles may not).
    """
    left = [capacity for _, _, capacity, _ in arcs]
    flow = [0] * len(arcs)
    while True:
        cost, through, changed = {source: 0}, {}, True
        while changed:
            changed = False
            for k, (a, b, _, price) in enumerate(arcs):
                for start, end, room, by in ((a, b, left[k] - flow[k], price), (b, a, flow[k], -price)):
                    if room > 0 and start in cost and cost[start] + by < cost.get(end, float("inf")):
                        cost[end], through[end], changed = cost[start] + by, (k, start, room), True
        if sink not in cost:
            return flow
        path, node = [], sink
        while node != source:
            path.append(through[node])
            node = through[node][1]
        amount = min(room for _, _, room in path)
        for k, start, _ in path:
            flow[k] += amount if arcs[k][0] == start else -amount


def plan_transfers(blocks: dict[tuple[int, int], tuple[int, int]], shards: int) -> list[Piece]:
    """Which rows move so that the new shards' row counts are at most one apart.

    ``blocks`` maps (old shard, block) to (rows, bytes).  Old shards from
    ``shards`` on are given up.
    """
    total = sum(rows for rows, _ in blocks.values())
    least, over = divmod(total, shards)
    must = -_COST_UNIT * (1 + max((size for _, size in blocks.values()), default=0)) * 4
    arcs = []
    for key, (rows, size) in sorted(blocks.items()):
        arcs.append(("source", key, rows, 0))
        arcs.append((key, "moving", rows, round(_COST_UNIT * size / max(1, rows))))
        if key[0] < shards:
            arcs.append((key, key[0], rows, 0))
    for shard in range(shards):
        arcs += [("moving", shard, total, 0), (shard, "sink", least, must), (shard, "over", 1, 0)]
    flow = cheapest_flow([*arcs, ("over", "sink", over, 0)], "source", "sink")
    arriving = [[b, n] for (a, b, _, _), n in zip(arcs, flow) if a == "moving" and n]
    pieces = []
    for (key, to, _, _), n in zip(arcs, flow):
        first = 0
        while to == "moving" and first < n:
            amount = min(n - first, arriving[0][1])
            pieces.append(Piece(*key, first, first + amount, arriving[0][0]))
            first += amount
            arriving[0][1] -= amount
            if not arriving[0][1]:
                arriving.pop(0)
    return pieces


def write_blocks(rows: DataFrame, old_shard: Column, folder: str) -> None:
    """Write ``rows`` (``doc_id, text``) as the blocks of their old shards; a null shard is shard 0."""
    mixed = F.xxhash64("doc_id")
    (
        rows.select("doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
        .withColumn("shard", F.coalesce(old_shard.cast("int"), F.lit(0)))
        .withColumn("block", F.pmod(F.shiftright(mixed, 20), F.lit(BLOCKS)).cast("int"))
        .repartitionByRange("shard", "block", mixed)
        .write.partitionBy("shard", "block")
        .parquet(folder)
    )


def _files(rows: DataFrame, *group: str) -> DataFrame:
    """``path`` and ``before``: the rows that the files in front have, by group and path."""
    counts = rows.groupBy(*group, F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    along = Window.partitionBy(*group).orderBy("path")
    return counts.select("path", (F.sum("n").over(along) - F.col("n")).alias("before"))


def _numbered(rows: DataFrame, name: str, *group: str) -> DataFrame:
    """``rows`` of Parquet files with their number within the group, from 0, in file order."""
    here = rows.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    return here.join(stored(_files(rows, *group), "resharding-files"), "path").withColumn(name, F.col("before") + F.col("row")).drop("path", "row", "before")


def reshard(spark: SparkSession, folder: str, shards: int) -> DataFrame:
    """Deal the blocks in ``folder`` to ``shards`` new shards and read all of them.

    Returns ``doc_id, text, size, shard, slot``: ``slot`` numbers the rows of a
    shard from 0 without gaps.  Rows that move are written to a new folder;
    blocks that keep all their rows are read where they are.
    """
    old = spark.read.schema(_SCHEMA).parquet(folder)
    totals = old.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).collect()  # a row for each block
    pieces = plan_transfers({(row["shard"], row["block"]): (row["n"], row["bytes"]) for row in totals}, shards)
    place = F.col("shard") * BLOCKS + F.col("block")
    touched = sorted({piece.shard * BLOCKS + piece.block for piece in pieces})
    columns = ["doc_id", "text", "size"]
    kept = old.filter(~place.isin(touched)) if touched else old
    if not touched:
        return _numbered(kept, "slot", "shard").select(*columns, "shard", "slot")
    moves = spark.createDataFrame(pieces, "shard int, block int, first long, last long, to int")
    again = run_folder(spark, "resharding-written")
    numbered = _numbered(old.filter(place.isin(touched)), "number", "shard", "block")
    inside = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    (
        numbered.alias("r")
        .join(F.broadcast(moves).alias("m"), (F.col("r.shard") == F.col("m.shard")) & (F.col("r.block") == F.col("m.block")) & inside, "left")
        .select(*columns, F.coalesce("to", "r.shard").alias("shard"))
        .write.partitionBy("shard")
        .parquet(again)
    )
    written = spark.read.schema("doc_id long, text string, size long, shard int").parquet(again)
    counts = [part.groupBy("shard", F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("n")) for part in (kept, written)]
    along = Window.partitionBy("shard").orderBy("path")
    before = stored(counts[0].union(counts[1]).select("path", (F.sum("n").over(along) - F.col("n")).alias("before")), "resharding-files")
    rows = [
        part.select(*columns, "shard", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
        for part in (kept, written)
    ]
    return rows[0].union(rows[1]).join(before, "path").select(*columns, "shard", (F.col("before") + F.col("row")).alias("slot"))
