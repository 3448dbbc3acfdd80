"""Which tokens of two vocabularies cover the same bytes, and how usual that is.

Both vocabularies encode a text; wherever a token of either ends at the same
byte, a group ends.  All tokens of a group are linked to one another.

The number of documents that hold a pair of linked ids is counted in dense
vectors.  A minimal perfect hash of all distinct pairs says which place of the
vector is whose.  Tasks fill vectors of their own, which are added up in two
steps, and a second pass over the documents looks the counts up.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from ratingkit.llm.batches import slices
from ratingkit.llm.perfect_hash import PerfectHash
from ratingkit.llm.tables import stored
from ratingkit.llm.workers import map_batches

#: Pairs are dealt by their hash to so many parts, each with its own perfect hash and vector.
PARTS = 64
#: Vectors of a part that are added up side by side.
BRANCHES = 8
#: Pairs whose counts a worker holds at a time; with more distinct pairs, documents are gone through again.
PAIRS_AT_ONCE = 8_000_000
#: Segments that are encoded in one go.
TOGETHER = 500
#: Segments of text that a worker remembers, and pairs that it counts, before it starts afresh.
REMEMBERED = 300_000
COUNTED = 4_000_000


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


class _Aligner:
    """Aligned segments of texts: parts that neither vocabulary ever joins to what comes before or after."""

    def __init__(self, first: str, second: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(second)
        if model.normalizer_spec.name != "identity" or not model.trainer_spec.byte_fallback:
            raise ValueError("the pieces must keep every byte of a text")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        pieces = [p.piece.replace("▁", " ") for p in model.pieces if p.type == kinds.NORMAL]
        # The space before a text is part of its first segment.
        model.normalizer_spec.add_dummy_prefix = False
        self._second = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        # Spark runs a task on every core already; more threads would only take more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._first = Tokenizer.from_str(first)
        self._first.encode_special_tokens = True
        # A byte-level token shows each byte as one character.
        self.first_lengths = np.array([len(self._first.id_to_token(n)) for n in range(self._first.get_vocab_size())])
        self._second_lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace("▁", " ").encode()) for p in model.pieces])
        self.n_second = len(model.pieces)
        # A segment ends after a letter or digit, unless it is one that a piece joins to what follows.
        joined = re.escape("_" + "".join({m[0] for p in pieces for m in re.finditer(r"\w(?=\W)", p)}))
        self.split = re.compile(rf"\W*\w+(?:(?<=[{joined}])\W+\w*)*|\W+").findall
        self._shown = [str(n) for n in range(max(len(self.first_lengths), self.n_second))]

    def align(self, inner: list[str], last: list[str], lossy: list[str], listed: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Align segments from within texts, from their ends, and those that the second vocabulary can't restore.

        For each in this order: ``[lossy, n_a, n_b, n_groups, n_links]``; all
        linked pairs, how often each, and in which segment; the groups as text.
        """
        # Segments from within texts can stand in any order: encoded together, they stay apart.
        texts = ["".join(inner[k : k + TOGETHER]) for k in range(0, len(inner), TOGETHER)] + last
        a = _flat([found.ids for found in self._first.encode_batch_fast(texts, add_special_tokens=False)])
        b = _flat(self._second.encode(texts, num_threads=1))
        ends_at = np.cumsum([len(segment.encode()) for segment in inner + last] + [0] * len(lossy), dtype=np.int64)
        a_ends, b_ends = np.cumsum(self.first_lengths[a]), np.cumsum(self._second_lengths[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_counts, b_counts, n_groups = (np.diff(np.searchsorted(x, ends_at, "right"), prepend=0) for x in (a_ends, b_ends, ends))
        closed = np.cumsum(n_groups)
        owner = np.repeat(np.arange(len(ends_at)), n_groups)
        sizes = np.bincount(a_group, minlength=len(ends)) * np.bincount(b_group, minlength=len(ends))
        links = np.diff(np.append(0, np.cumsum(sizes))[closed], prepend=0)
        failed = np.arange(len(ends_at)) >= len(inner) + len(last)
        figures = np.stack([failed, a_counts, b_counts, n_groups, links], axis=1).astype(np.int64)
        # Equal ids within a group count together, so a long group has few different pairs.
        a_key, a_times = np.unique(a_group * len(self._shown) + a, return_counts=True)
        b_key, b_times = np.unique(b_group * len(self._shown) + b, return_counts=True)
        b_first = np.searchsorted(b_key, np.arange(len(ends) + 1) * len(self._shown))
        group = a_key // len(self._shown)
        partners = (b_first[1:] - b_first[:-1])[group]
        left = np.repeat(np.arange(len(a_key)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + b_first[group[left]]
        pairs = (a_key[left] % len(self._shown)) * self.n_second + b_key[right] % len(self._shown)
        texts = self._groups(a, b, a_group, b_group, closed) if listed else []
        return figures, pairs, a_times[left] * b_times[right], owner[group[left]], texts

    def _groups(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, closed: np.ndarray) -> list[str]:
        a_text, b_text = ([self._shown[x] for x in ids.tolist()] for ids in (a, b))
        numbers = np.arange(closed[-1] + 1) if len(closed) else np.zeros(1, int)
        a_at, b_at = np.searchsorted(a_group, numbers).tolist(), np.searchsorted(b_group, numbers).tolist()
        groups = [",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m]) for i, j, k, m in zip(a_at, a_at[1:], b_at, b_at[1:])]
        return [";".join(groups[i:j]) for i, j in zip([0, *closed.tolist()], closed.tolist())]


def _part(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % PARTS


class _Counts:
    """In how many documents pairs stand, looked up by hash; a pair of another round counts as in none."""

    def __init__(self, name: str, rows: list, best: np.ndarray):
        self._name, self._best = name, best
        self._parts = {row.part: (pickle.loads(row.hash), np.frombuffer(row.pairs, np.int64), np.frombuffer(row.counts, np.int64)) for row in rows}

    def __eq__(self, other) -> bool:
        return isinstance(other, _Counts) and self._name == other._name

    def __hash__(self) -> int:
        return hash(self._name)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        order, found = np.argsort(_part(pairs), kind="stable"), np.zeros(len(pairs), np.int64)
        cuts = np.searchsorted(_part(pairs)[order], np.arange(PARTS + 1))
        for part, (number, keys, counts) in self._parts.items():
            own = order[cuts[part] : cuts[part + 1]]
            if len(own):
                at = np.maximum(number(pairs[own]), 0)
                found[own] = np.where(keys[at] == pairs[own], counts[at], 0)
        return found

    def figures(self, aligner: _Aligner, pairs: np.ndarray, times: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """``[n_best, count_sum]`` of ``n`` segments with these pairs."""
        counts = self(pairs)
        best = (counts > 0) & (counts == self._best[pairs // aligner.n_second])
        out = np.zeros((n, 2), np.int64)
        np.add.at(out[:, 0], owner, times * best)
        np.add.at(out[:, 1], owner, times * counts)
        return out


class _Segments:
    """The segments that a worker has aligned so far, by number."""

    def __init__(self, aligner: _Aligner, counts: _Counts | None):
        self._aligner, self._counts = aligner, counts
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self.texts: list[str] = []
        self.figures = np.empty((0, 5 if self._counts is None else 7), np.int64)
        self.pairs, self.starts = np.empty(0, np.int64), np.zeros(1, np.int64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the segments of all texts, and where each text starts and the last one ends."""
        if len(self._numbers) > REMEMBERED:
            self._clear()
        found = [self._aligner.split(" " + text) if text else [] for text in texts]
        last = {segments[-1] for segments in found if segments} - self._numbers.keys()
        fresh = set(chain.from_iterable(found)) - self._numbers.keys()
        if fresh:
            # The only character that the second vocabulary loses is its own sign for a space.
            lossy = [segment for segment in fresh if "▁" in segment]
            inner, last = list(fresh.difference(last, lossy)), list(last.difference(lossy))
            self._numbers.update(zip(chain(inner, last, lossy), range(len(self._numbers), len(self._numbers) + len(fresh))))
            figures, pairs, times, owner, listed = self._aligner.align(inner, last, lossy, self._counts is not None)
            if self._counts is None:
                self.pairs = np.concatenate([self.pairs, pairs])
                self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.bincount(owner, minlength=len(fresh))))
            else:
                figures = np.hstack([figures, self._counts.figures(self._aligner, pairs, times, owner, len(fresh))])
            self.figures = np.concatenate([self.figures, figures])
            self.texts += listed
        starts = np.cumsum([0, *map(len, found)])
        return np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(found)), np.int64, int(starts[-1])), starts


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> _Aligner:
    return _Aligner(first, second)


@lru_cache(maxsize=1)
def _segments(first: str, second: bytes, counts: _Counts | None) -> _Segments:
    return _Segments(_aligner(first, second), counts)


def _sums(figures: np.ndarray, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The figures of each text, summed over its segments."""
    return np.diff(np.vstack([np.zeros((1, figures.shape[1]), np.int64), np.cumsum(figures[numbers], axis=0)])[starts], axis=0)


def _added_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, places = np.unique(np.concatenate(pairs), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, places, np.concatenate(counts))
    return keys, sums


def _by_part(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(_part(pairs), kind="stable")
    cuts = np.searchsorted(_part(pairs)[order], np.arange(PARTS + 1)).astype(np.int32)
    columns = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(values[order])) for values in (pairs, counts)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), *columns], ["part", "pairs", "counts"])


def _count_pairs(first: str, second: bytes):
    """How many of a task's documents hold each pair of linked ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, pairs, counts = _segments(first, second, None), [], []
        for batch in slices(batches, "text"):
            numbers, starts = segments(batch.column("text").to_pylist())
            failed = _sums(segments.figures[:, :1], numbers, starts)[:, 0] > 0
            document = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            there = ~failed[document]
            once = np.unique(document[there] * len(segments.figures) + numbers[there])
            document, own = once // max(1, len(segments.figures)), once % max(1, len(segments.figures))
            lengths = segments.starts[own + 1] - segments.starts[own]
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(segments.starts[own], lengths)
            span = int(segments.pairs.max(initial=0)) + 1
            found, n = np.unique(np.unique(np.repeat(document, lengths) * span + segments.pairs[at]) % span, return_counts=True)
            pairs.append(found)
            counts.append(n)
            if sum(map(len, pairs)) > COUNTED:
                merged = _added_up(pairs, counts)
                pairs, counts = [merged[0]], [merged[1]]
                if len(merged[0]) > COUNTED // 2:
                    yield _by_part(*merged)
                    pairs, counts = [], []
        if pairs:
            yield _by_part(*_added_up(pairs, counts))

    return run


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A perfect hash for every part, and its pairs in the order of their numbers."""
    parts: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        part, pair = (batch.column(c).to_numpy() for c in ("part", "pair"))
        for own in np.unique(part).tolist():
            parts.setdefault(own, []).append(pair[part == own])
    for part, found in parts.items():
        pairs = np.concatenate(found)
        number = PerfectHash(pairs)
        ordered = np.empty_like(pairs)
        ordered[number(pairs)] = pairs
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([pickle.dumps(number)]), pa.array([ordered.tobytes()], pa.binary())], ["part", "hash", "pairs"]
        )


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One dense vector for each part in the task: the counts of pairs, or vectors of counts, added up."""
    sums: dict[int, np.ndarray] = {}
    numbers: dict[int, PerfectHash] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.column("part")[row].as_py()
            counts = batch.column("counts")[row]
            if "hash" not in batch.schema.names:
                vector = np.frombuffer(counts.as_py(), np.int64)
                sums[part] = sums[part] + vector if part in sums else vector
                continue
            if part not in numbers:
                numbers[part] = pickle.loads(batch.column("hash")[row].as_py())
                sums[part] = np.zeros(len(numbers[part]), np.int64)
            # The pairs of a row are distinct, and so are their places.
            sums[part][numbers[part](batch.column("pairs")[row].values.to_numpy())] += counts.values.to_numpy()
    for part, vector in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([vector.tobytes()], pa.binary())], ["part", "counts"])


def _best_counts(n_second: int):
    """The highest count that each first id has in a part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
                ids, places = np.unique(np.frombuffer(pairs, np.int64) // n_second, return_inverse=True)
                best = np.zeros(len(ids), np.int64)
                np.maximum.at(best, places, np.frombuffer(counts, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best)], ["id", "best"])

    return run


def pair_counts(documents: DataFrame, first: str, second: bytes) -> DataFrame:
    """``(part, hash, pairs, counts)``: the distinct linked pairs of each part and how many documents hold each."""
    found = stored(
        documents.select("text").transform(map_batches, _count_pairs(first, second), "part int, pairs array<long>, counts array<long>"), "linked-pairs"
    )
    distinct = found.select("part", F.explode("pairs").alias("pair")).distinct().repartition("part")
    hashed = stored(distinct.transform(map_batches, _hash_parts, "part int, hash binary, pairs binary"), "pair-hashes")
    branches = hashed.select("part", "hash", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch"))
    vectors = (
        found.filter(F.size("pairs") > 0)
        .withColumn("branch", F.pmod(F.xxhash64("pairs", "counts"), F.lit(BRANCHES)).cast("int"))
        .join(branches, ["part", "branch"]).select("part", "pairs", "counts", "hash")
        .transform(map_batches, _vectors, "part int, counts binary")
        .repartition("part")
        .transform(map_batches, _vectors, "part int, counts binary")
    )
    return stored(hashed.join(vectors, "part"), "pair-counts")


def _align_documents(first: str, second: bytes, counts: _Counts, last: bool):
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _segments(first, second, counts)
        for batch in slices(batches, "text"):
            numbers, starts = segments(batch.column("text").to_pylist())
            sums = _sums(segments.figures, numbers, starts)
            fine = sums[:, 0] == 0
            sums = sums[:, 1:] * fine[:, None]
            for k, name in enumerate(("n_best", "count_sum"), 4):
                sums[:, k] += batch.column(name).to_numpy()
            digests = [
                hashlib.sha256(";".join([segments.texts[n] for n in numbers[i:j].tolist()]).encode()).hexdigest() if ok and i < j else ""
                for i, j, ok in zip(starts.tolist(), starts[1:].tolist(), fine.tolist())
            ]
            texts = pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts, *(pa.array(sums[:, k].copy()) for k in range(len(names))), pa.array(digests, pa.string())],
                ["doc_id", "text", *names, "groups_sha256"],
            )

    return run


def align_tokens(documents: DataFrame, first: str, second: bytes) -> DataFrame:
    """One row per document: how its tokens of two vocabularies lie to each other, and how usual their links are.

    ``first`` is the JSON text of a byte-level tokenizer (A), which encodes a
    space and the text, and ``second`` a serialised sentencepiece model (B),
    which adds that space itself.  Names of special tokens in a text are
    ordinary text.  Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (linked token pairs), ``n_best`` (links whose ids
    stand together in as many documents as the A id's most usual partner does),
    ``count_sum`` (that number of documents, over all links) and
    ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text has no tokens, like one that B cannot restore byte for
    byte: zeros and an empty digest.  Repeated rows count as documents of their own.
    """
    table = pair_counts(documents, first, second)
    n_second = _aligner(first, second).n_second
    best = np.zeros(len(_aligner(first, second).first_lengths), np.int64)
    # One row for each id of the first vocabulary at most.
    for row in table.select("pairs", "counts").transform(map_batches, _best_counts(n_second), "id long, best long").groupBy("id").agg(F.max("best").alias("best")).collect():
        best[row.id] = row.best
    rounds, held = [[]], 0
    for row in table.select("part", (F.octet_length("pairs") / 8).cast("long").alias("n")).orderBy("part").collect():
        if held and held + row.n > PAIRS_AT_ONCE:
            rounds, held = [*rounds, []], 0
        rounds[-1].append(row.part)
        held += row.n
    rows = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    figures = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    for number, parts in enumerate(rounds, 1):
        counts = _Counts(uuid.uuid4().hex, table.filter(F.col("part").isin(parts)).collect(), best)
        last = number == len(rounds)
        rows = rows.select("doc_id", "text", "n_best", "count_sum").transform(
            map_batches, _align_documents(first, second, counts, last), f"doc_id long, text string, {figures}"
        )
        if not last:
            # Written, so that a worker holds the counts of one round at a time.
            rows = stored(rows, "aligned-documents")
    return rows.drop("text")
