"""Removal of multi-line passages that occur again across a corpus.

From every line with a word a run of lines begins, which ends as soon as it has
two lines and enough words.  So the runs depend on the content alone and are the
same again wherever a passage stands, however short it is.  Runs with equal
digests are compared byte by byte with their first occurrence before their
lines are removed.

Most documents share no passage.  Two small bit maps of document hashes tell
which ones may hold a first occurrence or a repeated one; only these are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingkit.llm.batches import slices
from ratingkit.llm.bit_sets import found, hash_set
from ratingkit.llm.tables import stored
from ratingkit.llm.workers import map_batches

#: Shorter runs are too common to be passages.
LEAST_WORDS = 20


def line_chunks(text: bytes) -> dict[int, tuple[int, bytes]]:
    """For the first line of every run its last line and its text, without the last line end.

    A run has two lines or more.  A repeated passage of ``LEAST_WORDS`` in two or
    more whole lines always holds a run, whatever surrounds it.
    """
    lines = text.split(b"\n")
    words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    before = np.append(0, np.cumsum(words))
    starts = np.flatnonzero((words[:-1] > 0) & (before[-1] - before[:-2] >= LEAST_WORDS))
    if not len(starts):
        return {}
    places = np.append(0, np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)) + 1))
    ends = np.maximum(np.searchsorted(before, before[starts] + LEAST_WORDS) - 1, starts + 1)
    return {
        start: (end, text[first:after])
        for start, end, first, after in zip(starts.tolist(), ends.tolist(), places[starts].tolist(), (places[ends + 1] - 1).tolist())
    }


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows, numbers, digests = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for number, (_, chunk) in line_chunks(text or b"").items():
                rows.append(row)
                numbers.append(number)
                digests.append(xxhash.xxh3_128_digest(chunk))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        ids = batch.select(["doc_id", "version"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*ids.columns, pa.array(numbers, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
            ["doc_id", "version", "number", "high", "low"],
        )


def _first_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = []
        for text, owned in zip(batch.column("text").to_pylist(), batch.column("owned").to_pylist()):
            chunks = line_chunks(text)
            found += [(x["high"], x["low"], chunks[x["number"]][1]) for x in owned]
        high, low, passages = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(passages, pa.binary())], ["high", "low", "passage"])


def _without(schema: T.StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, counts = [], []
            for text, again in zip(batch.column("text").to_pylist(), batch.column("again").to_pylist()):
                chunks = line_chunks(text) if again else {}
                gone = set()
                for number, passage in ((x["number"], x["passage"]) for x in again or []):
                    last, chunk = chunks[number]
                    if chunk == passage:
                        gone.update(range(number, last + 1))
                texts.append(b"\n".join(line for k, line in enumerate(text.split(b"\n")) if k not in gone) if gone else text)
                counts.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), pa.array(texts, pa.binary()), pa.array(counts, pa.int32())], schema.names
            )

    return run


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` without the passages that an earlier document, or the same one, already has.

    A passage is a run of two or more lines with ``LEAST_WORDS`` words; its
    first occurrence by ``doc_id``, then by place, stays.  Runs overlap, and the
    first occurrence of every line is kept.  ``text`` is replaced and
    ``n_removed`` (int) counts the removed lines; other columns pass unchanged, but for one named ``n_removed``, which is replaced.  Null texts
    stay null.  Rows that repeat both ``doc_id`` and ``text`` count as one
    document and stay alike; a null ``doc_id`` sorts first.
    """
    kept = [c for c in documents.columns if c.lower() not in ("text", "n_removed")]
    texts = documents.select(
        "doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version"), F.col("text").cast("binary").alias("text"), F.struct(*kept).alias("own")
    )
    place = F.struct("doc_id", "version", "number")
    chunks = stored(
        texts.select("doc_id", "version", "text").transform(map_batches, _digests, "doc_id long, version long, number int, high long, low long"),
        "line-chunks",
    )
    firsts = (
        chunks.groupBy("high", "low")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("high", "low", "first")
    )
    firsts = stored(firsts, "line-chunk-firsts")
    owners = firsts.groupBy(F.col("first.doc_id").alias("d"), F.col("first.version").alias("v")).agg(
        F.collect_list(F.struct(F.col("first.number").alias("number"), "high", "low")).alias("owned")
    )
    document = F.xxhash64("doc_id", "version")
    passages = (
        texts.filter(found(hash_set(firsts.select(F.xxhash64("first.doc_id", "first.version"))), document)).select("doc_id", "version", "text")
        .join(owners, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")))
        .select("text", "owned")
        .transform(map_batches, _first_texts, "high long, low long, passage binary")
        .dropDuplicates(["high", "low"])
    )
    repeats = stored(chunks.join(firsts, ["high", "low"]).filter(place != F.col("first")).select("doc_id", "version", "number", "high", "low"), "line-chunk-repeats")
    again = (
        repeats.join(passages, ["high", "low"])
        .groupBy(F.col("doc_id").alias("d"), F.col("version").alias("v"))
        .agg(F.collect_set(F.struct("number", "passage")).alias("again"))
    )
    schema = T.StructType([T.StructField("own", texts.schema["own"].dataType), T.StructField("text", T.BinaryType()), T.StructField("n_removed", T.IntegerType())])
    moved = found(hash_set(repeats.select(document)), document)
    cleaned = (
        texts.filter(moved)
        .join(again, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left")
        .select("own", "text", "again")
        .transform(map_batches, _without(schema), schema)
        .union(texts.filter(~moved).select("own", "text", F.lit(0)))
    )
    columns = [F.col("text").cast("string").alias(c) if c.lower() == "text" else F.col("own")[c].alias(c) for c in documents.columns if c.lower() != "n_removed"]
    return cleaned.select(*columns, "n_removed")
