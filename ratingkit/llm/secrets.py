"""Secrets in texts: known notations, and strings in the format of those found there.

Values that stand where a credential is expected (after ``password =``, with a
provider's prefix, as long hexadecimal numbers) are labelled examples.  From a
sample of them one probabilistic automaton for each notation is inferred, and
one from ordinary long strings.  Every long string of the corpus is then scored
by how much likelier a credential's format makes it than an ordinary one.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.automata import Automaton
from ratingkit.llm.batches import slices
from ratingkit.llm.workers import map_batches

#: Notations in the order in which spans with the same start are listed; FORMAT spans are found by likelihood.
KINDS = ("assign", "access", "hex")
FORMAT, ORDINARY = "format", "ordinary"

#: Each automaton is inferred from at most so many different values of up to MOST_LENGTH characters, chosen by hash.
MOST_EXAMPLES = 2_000
MOST_LENGTH = 200
#: Fewer examples say nothing about a format.
LEAST_EXAMPLES = 20
#: Strings from this length on are scored.
LEAST_LENGTH = 16
#: Nats by which a credential's format must make a string likelier than the ordinary strings do (3: twenty times).
LEAST_SCORE = 3.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_NAMES = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_LENGTH)

#: Characters of one class are alike in a format: digits, letters up to f and beyond in either case; marks stand for themselves.
_CLASSES = str.maketrans({c: k for k, group in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in group})


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, place in KINDS, end, value)`` of every credential in a known notation, in order."""
    spans = [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(spans)


def _other_strings(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[re.Match]:
    """Long strings that share no character with a span."""
    spans, at, reach = sorted(spans), 0, 0
    for match in _LONG.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= match.start():
            yield match


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's examples of each notation with the smallest hashes."""
    chosen = defaultdict(dict)
    for batch in slices(batches, "text"):
        for text in batch.column("text").to_pylist():
            spans = known_spans(text or "")
            for _, kind, _, value in spans:
                chosen[KINDS[kind]][value] = None
            for match in _other_strings(text or "", spans):
                chosen[ORDINARY][match[0]] = None
        for kind, values in chosen.items():
            fitting = ((xxhash.xxh3_64_intdigest(v) >> 1, v) for v in values if len(v) <= MOST_LENGTH)
            chosen[kind] = {v: h for h, v in heapq.nsmallest(MOST_EXAMPLES, fitting)}
    rows = [(kind, value, h) for kind, values in chosen.items() for value, h in values.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int64()))], ["kind", "value", "hash"])


def infer_formats(documents: DataFrame) -> dict[str, Automaton]:
    """An automaton for each notation with enough examples in ``documents``, and one for ``ORDINARY`` strings."""
    order = Window.partitionBy("kind").orderBy("hash", "value")
    rows = (
        documents.select("text").transform(map_batches, _examples, "kind string, value string, hash long")
        .distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= MOST_EXAMPLES)
        .collect()  # bounded by the sample
    )
    values = defaultdict(list)
    for row in rows:
        values[row.kind].append(row.value.translate(_CLASSES))
    return {kind: Automaton(found) for kind, found in values.items() if kind == ORDINARY or len(found) >= LEAST_EXAMPLES}


def format_score(value: str, formats: dict[str, Automaton]) -> float:
    """Nats by which the likeliest credential format beats an ordinary string.

    Ordinary strings include credentials nobody labelled.  The rarer these are
    among them, the higher they score; numbers that stand everywhere score low.
    """
    symbols = value.translate(_CLASSES)
    best = max((automaton.score(symbols) for kind, automaton in formats.items() if kind != ORDINARY), default=float("-inf"))
    ordinary = formats[ORDINARY].score(symbols) if ORDINARY in formats else 0.0
    return best - ordinary


def _listed(spans: list[tuple]) -> str:
    return ",".join(f"{(*KINDS, FORMAT)[kind]}:{start}:{end}" for start, kind, end, *_ in sorted(spans))


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    The counts are those of the known notations and ``base_sha256`` is the
    SHA-256 of their spans, listed as ``kind:start:end`` in code points.
    ``spans`` lists them together with the ``format`` spans, strings that are as
    likely to be credentials as the labelled ones.  A null text counts as empty;
    repeated rows each get their own result.
    """
    formats = infer_formats(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, digests, listed = [[], [], []], [], []
            for text in batch.column("text").to_pylist():
                spans = known_spans(text or "")
                for kind, column in enumerate(counts):
                    column.append(sum(span[1] == kind for span in spans))
                digests.append(hashlib.sha256(_listed(spans).encode()).hexdigest())
                added = [
                    (m.start(), len(KINDS), m.end()) for m in _other_strings(text or "", spans) if format_score(m[0], formats) >= LEAST_SCORE
                ]
                listed.append(_listed([*spans, *added]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(listed, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return documents.select("doc_id", "text").transform(
        map_batches, scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
