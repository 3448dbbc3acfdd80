"""Near-duplicate documents by MinHash bands, odd sketches and a check on whole shingle sets.

Documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  The steps:

1. One pass over the texts gives each document the size and a 128-bit digest
   of its shingle set and the keys of its MinHash bands.  Documents with equal
   sets form a class, and only classes go on.
2. In every bucket of equal band keys each class is compared with the smallest
   one, so a bucket of any size costs one comparison for each member.
3. Buckets whose members are then still in different components are compared
   in full, but without writing out their pairs: MinHash samples folded into
   odd sketches (parity bitmaps whose XOR population count gives the size of
   the difference) leave only pairs near or over the threshold.  Members
   already joined are never compared, and large buckets are dealt to tasks in
   square blocks.
4. Every pair that is left is confirmed or refused on its full shingle sets.

With 24 bands of 4 values a pair at a similarity of 0.75 shares no bucket with
a probability of 0.0001; it falls fast above that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.batches import slices
from ratingkit.llm.components import components
from ratingkit.llm.tables import stored
from ratingkit.llm.words import shingles, windows
from ratingkit.llm.workers import map_batches

BANDS = 24
ROWS = 4
SAMPLES = 1024
SKETCH_BITS = 2048
BLOCK = 4096
_SLICE = 8192


@lru_cache(maxsize=4)
def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingle_set: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of a non-empty set under each of ``n`` hash functions."""
    factors, least = _factors(n)[:, None], np.full(n, 2**64 - 1, np.uint64)
    step = max(1, _SLICE * 96 // n)
    for start in range(0, len(shingle_set), step):
        part = shingle_set[None, start : start + step]
        np.minimum(least, (factors * part).min(axis=1), out=least)
    return least


def band_keys(shingle_set: np.ndarray) -> np.ndarray:
    """One 64-bit key for each MinHash band."""
    least = minhashes(shingle_set, BANDS * ROWS).reshape(BANDS, ROWS)
    numbered = np.column_stack([np.arange(BANDS, dtype=np.uint64), least])
    return windows(numbered.ravel(), ROWS + 1)[:: ROWS + 1]


def odd_sketch(shingle_set: np.ndarray) -> np.ndarray:
    """MinHash samples folded into a bitmap: a bit tells whether an odd number of samples fell on it."""
    samples = np.column_stack([np.arange(SAMPLES, dtype=np.uint64), minhashes(shingle_set, SAMPLES)])
    falls = np.bincount((windows(samples.ravel(), 2)[::2] % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.uint64)


def largest_difference(percent: int) -> int:
    """The most differing sketch bits to expect of a pair at the threshold: the mean and four deviations."""
    apart = 1 - percent / 100
    kept = np.exp(-4 * SAMPLES * apart / SKETCH_BITS)
    mean = SKETCH_BITS * (1 - kept) / 2
    sampling = 4 * SAMPLES * apart * (1 - apart) * kept**2
    collisions = max(0.0, SKETCH_BITS * (1 - kept**2) / 4 - 2 * SAMPLES * apart * kept**2)
    return int(np.ceil(mean + 4 * np.sqrt(sampling + collisions)))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two non-empty sets is at least ``percent``."""
    small, large = min(len(a), len(b)), max(len(a), len(b))
    if 100 * small < percent * large:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (small + large - both)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sizes, high, low, keys = [], [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            digest = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64) if len(found) else (None, None)
            high.append(digest[0])
            low.append(digest[1])
            keys.append(band_keys(found).view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "high", "low", "keys"],
        )


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = map(shingles, batch.column(1).to_pylist())
        sketches = [odd_sketch(own).tobytes() + band_keys(own).tobytes() for own in sets]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketches, pa.binary())], ["node", "sketch"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in slices(batches, "one", "other"):
            keep = []
            for a, one, other in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if last is None or one != last:
                    last, last_set = one, shingles(one)
                keep.append(similar(last_set, shingles(other), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that are equal in their first ``keys`` columns, whole even across batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.column_stack([batch.column(k).to_numpy() for k in range(keys)])
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        if rest and any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys)):
            yield pa.Table.from_batches(rest)
            rest = []
        start = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*rest, batch.slice(start, cut - start)])
            rest, start = [], cut
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def _close_pairs(most: int):
    """In every block, the pairs of different components whose sketches differ in at most ``most`` bits.

    A pair that shares several buckets is given by that of its first common band alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            node, component = group["node"].to_numpy(), group["component"].to_numpy()
            moved = group["moved"].to_numpy(zero_copy_only=False)
            data = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
            bits, bands = data[:, :-BANDS], data[:, -BANDS:]
            key, first = np.int64(group["key"][0].as_py()).view(np.uint64), group["first"][0].as_py()
            left, right = np.flatnonzero(moved), np.flatnonzero(~moved)
            a, b = [], []
            for i in left.tolist():
                apart = np.bitwise_count(bits[right] ^ bits[i]).sum(axis=1, dtype=np.int64)
                near = right[(apart <= most) & (component[right] != component[i])]
                near = near[(component[near] == first) | (node[near] > node[i])]
                near = near[bands[near, (bands[near] == bands[i]).argmax(axis=1)] == key]
                a.append(np.full(len(near), node[i]))
                b.append(node[near])
            if a and sum(map(len, a)):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose documents reach the threshold on their full shingle sets."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "one", "other").transform(map_batches, _confirm(percent), "a long, b long")


def _open_pairs(members: DataFrame, joined: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Close pairs, by their sketches, within buckets that span several components."""
    placed = (
        members.filter("node != leader")
        .join(joined, "node", "left")
        .select("key", "node", F.coalesce("component", "node").alias("component"))
    )
    spans = (
        placed.groupBy("key")
        .agg(F.min("component").alias("first"), F.max("component").alias("last"), F.count(F.lit(1)).alias("n"))
        .filter("first != last")
        .select("key", "first", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    rows = stored(placed.join(spans, "key"), "near-text-open")
    sketches = (
        texts.join(rows.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select("doc_id", "text")
        .transform(map_batches, _sketches, "node long, sketch binary")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # A bucket's first component usually holds most of it: the others are moved to every block of the bucket.
    moved = rows.filter("component != first").select("key", own.alias("i"), F.explode(every).alias("j"), "first", "node", "component", F.lit(True).alias("moved"))
    still = rows.select(
        "key", F.explode(every).alias("i"), own.alias("j"), "first", "node", "component", F.lit(False).alias("moved")
    )
    blocks = moved.union(still).join(sketches, "node").select("key", "i", "j", "first", "node", "component", "moved", "sketch")
    close = (
        blocks.repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
        .transform(map_batches, _close_pairs(largest_difference(percent)), "a long, b long")
    )
    return close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, component_id, kept``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links of at least ``percent`` similarity, itself included, and ``kept``
    marks the document that has this id.  Null, empty and blank texts have no
    shingles and link with nothing.  Rows that repeat a ``doc_id`` are one
    node of the graph.  A row without ``doc_id`` takes the component of the
    documents with an equal shingle set, if any has an id, and is not kept.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = stored(texts.transform(map_batches, _signatures, "doc_id long, n_shingles long, high long, low long, keys array<long>"), "near-text-signatures")
    classes = signed.filter("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("node"))
    bands = (
        signed.join(classes, ["high", "low"])
        .filter("doc_id = node")
        .select("node", F.explode("keys").alias("key"))
    )
    buckets = bands.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader != last").select("key", "leader")
    members = stored(bands.join(buckets, "key").select("key", "node", "leader"), "near-text-buckets")

    first = members.filter("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    joined = components(_confirmed(first, texts, percent))
    more = _confirmed(_open_pairs(members, joined, texts, percent), texts, percent)

    def place(links: DataFrame, end: str) -> DataFrame:
        known = joined.select(F.col("node").alias(end), "component")
        return links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")

    merged = components(place(place(more, "a"), "b"))
    final = (
        classes.join(joined, "node", "left")
        .select("high", "low", F.coalesce("component", "node").alias("node"))
        .join(merged, "node", "left")
        .select("high", "low", F.coalesce("component", "node").alias("component"))
    )
    return (
        signed.join(final, ["high", "low"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )
