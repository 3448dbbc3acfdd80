"""Token ids of a corpus in ORC files, in document order.

ORC stores the ids with its integer run-length encoding.  Row indexes and
Bloom filters on ``doc_id`` let a reader that asks for some documents skip the
stripes and row groups without them, and stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingkit.llm.batches import slices
from ratingkit.llm.pretokens import PretokenEncoder, id_lists
from ratingkit.llm.workers import map_batches

ORC_OPTIONS = {
    "orc.stripe.size": str(32 * 1024 * 1024),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _shown_bytes() -> dict[int, str]:
    """How byte-level tokenizers show bytes: printable Latin-1 as it is, the others from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PretokenEncoder:
    """Encodes pre-tokens with the tokenizer's model; a special token's name in a text is ordinary text."""
    tokenize, shown = Tokenizer.from_str(vocabulary).model.tokenize, _shown_bytes()
    return PretokenEncoder(
        lambda piece: [token.id for token in tokenize(piece.encode().decode("latin-1").translate(shown))]
    )


def write_token_files(documents: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> None:
    """Encode every whole ``text`` and write the ids, ``end_id`` appended, to ORC files in ``folder``.

    ``vocabulary`` is the JSON text of a byte-level tokenizer.  The files hold
    ``part, doc_id, start, n_tokens, ids`` in ascending ``doc_id`` order (null
    ids first): ``part`` numbers the written parts in this order and ``start``
    counts the ids before a document within its part.  A null or empty text has
    the end id only; rows that repeat a ``doc_id`` stand next to each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, counts = encode([text or "" for text in batch.column("text").to_pylist()])
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), part, np.int32)), batch.column("doc_id"), pa.array(starts), pa.array(counts), id_lists(ids, counts)],
                ["part", "doc_id", "start", "n_tokens", "ids"],
            )

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.transform(map_batches, run, "part int, doc_id long, start long, n_tokens long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the files in ``folder``; ``start`` counts the ids of all documents before."""
    files = spark.read.orc(folder)
    # One row for each written part, which holds megabytes of ids.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return files.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers, in place of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "start", "n_tokens"]).columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").transform(map_batches, run, "doc_id long, start long, n_tokens long, ids_crc32 long")
