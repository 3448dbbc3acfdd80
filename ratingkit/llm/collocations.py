"""Phrases whose words belong together, mined from stripes.

A stripe is a prefix with a counter of the words that follow it.  Tasks count
stripes and Spark merges them entry by entry.  A phrase's frequency is an entry
of its prefix's stripe; the longest-lasting extension to the right is the
stripe's maximum, and the one to the left is found through the stripes of
phrases that end in it.

Most phrases are rare and need no stripe.  A first pass counts all phrases by
hash in a table of fixed size, where one place may stand for several of them.
The second pass builds stripes for the phrases whose place has counts enough.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.batches import slices
from ratingkit.llm.tables import stored
from ratingkit.llm.words import hashes, windows
from ratingkit.llm.workers import map_batches

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one keeps so many hundredths of its occurrences.
SUBSUMED = 80
SCALE = 2_000_000

#: A stripe is dealt to so many buckets by its next words, and that of single words, which holds all of them, to every one.
PARTS = 16
#: Words that a task counts before it passes stripes on.
HELD = 4_000_000

#: Places of the table that counts phrases by hash, and the parts in which it is added up.
PLACES = 1 << 32
TABLE_PARTS = 1024
#: The table's verdict on so many neighbouring places is one bit of the 8 MB that every task gets.
MERGED = 64

#: Stands between pieces of text; no UTF-8 text has this byte.
_BREAK = b"\xff"
_CHARACTERS = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

#: A language's stripes of one bucket in one row: a line for each stripe, with spaces between its entries.  No word has either.
_STRIPES = pa.schema([("bucket", pa.int32()), ("lang", pa.string()), ("prefix", pa.string()), ("next", pa.string()), ("counts", pa.string())])


class _Vocabulary(dict):
    """Numbers from 1 for the words of one language; 0 is a break between pieces."""

    def __init__(self, language: str, words: list[bytes], languages: list[str]):
        super().__init__({_BREAK: 0})
        self._language, self._words, self._languages = language, words, languages

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self._words)
        self._words.append(word)
        self._languages.append(self._language)
        return number


def pieces(text: bytes) -> list[bytes]:
    """The lower-case words of a text with a break after each piece."""
    return (text.translate(_CHARACTERS) + _BREAK).replace(_BREAK, b" \xff ").split()


def _word_hashes(words: list[bytes], languages: list[str]) -> np.ndarray:
    """Equal words of two languages differ."""
    return hashes([word + b" " + language.encode() for word, language in zip(words, languages)])


def _phrase_places(own: np.ndarray, numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the phrases of ``size`` words start, and their places in the table of counts; 0 is a break."""
    starts = np.flatnonzero(np.logical_and.reduce([numbers[j : len(numbers) - size + 1 + j] > 0 for j in range(size)]))
    return starts, windows(own[numbers], size)[starts] >> np.uint64(32)


def _count_places(numbers: np.ndarray, words: list[bytes], languages: list[str], longest: int) -> Iterator[pa.RecordBatch]:
    """How many phrases fall on each place, by part of the table."""
    own, width = _word_hashes(words, languages), PLACES // TABLE_PARTS
    for size in range(1, longest + 1):
        places, counts = np.unique(_phrase_places(own, numbers, size)[1].astype(np.uint32), return_counts=True)
        cuts = np.searchsorted(places, np.arange(TABLE_PARTS + 1, dtype=np.int64) * width).tolist()
        gaps = np.diff(places, prepend=np.uint32(0))
        gaps[[a for a, b in zip(cuts, cuts[1:]) if a < b]] = places[[a for a, b in zip(cuts, cuts[1:]) if a < b]] % np.uint32(width)
        full = np.minimum(counts, 255).astype(np.uint8)
        # Steps between places are small: byte by byte, most of what is shuffled is zeros.
        steps = [gaps[a:b].view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(cuts, cuts[1:])]
        counted = [full[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(range(TABLE_PARTS), pa.int32()), pa.array(steps), pa.array(counted)], ["part", "steps", "counts"])


def _frequent_places(least: int):
    """One bit for every ``MERGED`` places of a part: whether one of them has ``least`` counts.  Rows come by part."""
    width = PLACES // TABLE_PARTS

    def verdict(part: int, table: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits((table >= least).reshape(-1, MERGED).any(axis=1), bitorder="little")
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits.tobytes()])], ["part", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, table = None, None
        for batch in batches:
            for part, steps, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "steps", "counts"))):
                if part != current:
                    if table is not None:
                        yield verdict(current, table)
                    current, table = part, np.zeros(width, np.uint16)
                places = np.cumsum(np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0], dtype=np.int64)
                # A task's count stops at 255; so does the sum, above any that matters.
                table[places] = np.minimum(table[places] + np.frombuffer(counts, np.uint8), 255)
        if table is not None:
            yield verdict(current, table)

    return run


def _joined(texts: pa.Array, heads: np.ndarray, separator: str) -> pa.Array:
    """One text for each run of ``texts``; runs start at ``heads``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(heads, len(texts)), pa.int32()), texts), separator)


def _stripes(own: np.ndarray, numbers: np.ndarray, words: list[bytes], languages: list[str], size: int, frequent: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The stripes of all phrases of ``size`` words that may be frequent; ``numbers`` are places in ``words``, ``own`` their hashes."""
    starts, places = _phrase_places(own, numbers, size)
    bit = (places // np.uint64(MERGED)).astype(np.int64)
    starts = starts[(frequent[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
    prefix = np.zeros(len(starts), np.int64)
    for j in range(size - 1):
        prefix = np.unique(prefix * len(words) + numbers[starts + j], return_inverse=True)[1]
    _, first, counts = np.unique(prefix * len(words) + numbers[starts + size - 1], return_index=True, return_counts=True)
    prefix, at = prefix[first], starts[first]
    last = own[numbers[at + size - 1]]
    bucket = (windows(own[numbers], size - 1)[at] + last % np.uint64(PARTS) if size > 1 else last) % np.uint64(buckets)
    names, language = np.unique(languages, return_inverse=True)
    row = language[numbers[at]] * buckets + bucket.astype(np.int64)
    order = np.argsort(row, kind="stable")
    row, prefix, at, counts = row[order], prefix[order], at[order], counts[order]
    new_row = np.diff(row, prepend=-1) != 0
    heads = np.flatnonzero(new_row | (np.diff(prefix, prepend=-1) != 0))
    rows, row = np.flatnonzero(new_row[heads]), row[new_row]
    texts = pa.array(words, pa.binary()).cast(pa.string(), safe=False)
    leading = [texts.take(pa.array(numbers[at[heads] + j])) for j in range(size - 1)]
    columns = [
        pc.binary_join_element_wise(*leading, " ") if leading else pa.array([""] * len(heads), pa.string()),
        _joined(texts.take(pa.array(numbers[at + size - 1])), heads, " "),
        _joined(pa.array(counts).cast(pa.string()), heads, " "),
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(row % buckets, pa.int32()), pa.array(names[row // buckets], pa.string()), *(_joined(c, rows, "\n") for c in columns)], schema=_STRIPES
    )


def _by_bucket(stripes: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each bucket and language, with all lines of its rows."""
    rows = pa.Table.from_batches(stripes).sort_by([("bucket", "ascending"), ("lang", "ascending")]).combine_chunks().to_batches()[0]
    language = rows["lang"].dictionary_encode().indices.to_numpy()
    heads = np.flatnonzero((np.diff(rows["bucket"].to_numpy(), prepend=-1) != 0) | (np.diff(language, prepend=-1) != 0))
    lines = [_joined(rows[c], heads, "\n") for c in ("prefix", "next", "counts")]
    return pa.RecordBatch.from_arrays([rows["bucket"].take(pa.array(heads)), rows["lang"].take(pa.array(heads)), *lines], schema=_STRIPES)


def _all_stripes(frequent: np.ndarray, longest: int, buckets: int):
    def run(numbers: np.ndarray, words: list[bytes], languages: list[str]) -> Iterator[pa.RecordBatch]:
        own = _word_hashes(words, languages)
        stripes = [_stripes(own, numbers, words, languages, size, frequent, buckets) for size in range(1, longest + 1)]
        # All words of a language, as a phrase of no words.
        totals = Counter()
        for language, n in zip(languages, np.bincount(numbers, minlength=len(words)).tolist()):
            totals[language] += n
        del totals[""]
        rows = [(0, language, "", "", str(n)) for language, n in totals.items()]
        yield _by_bucket([*stripes, pa.RecordBatch.from_pylist([dict(zip(_STRIPES.names, row)) for row in rows], schema=_STRIPES)])

    return run


def _numbered(use):
    """Apply ``use`` to the numbered words of a task's texts, so many at a time as may be held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, languages, known, texts, held = [_BREAK], [""], {}, [], 0
        for batch in slices(batches, "text"):
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if language not in known:
                    known[language] = _Vocabulary(language, words, languages)
                found = pieces(text)
                texts.append(np.fromiter(map(known[language].__getitem__, found), np.int64, len(found)))
                held += len(found)
            if held >= HELD:
                yield from use(np.concatenate(texts), words, languages)
                words, languages, known, texts, held = [_BREAK], [""], {}, [], 0
        if held:
            yield from use(np.concatenate(texts), words, languages)

    return run


def _likely_frequent(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """The table's verdicts on all places: a bit array of ``PLACES / MERGED`` bits."""
    if least > 255:
        raise ValueError("the table counts to 255")
    count = _numbered(partial(_count_places, longest=longest))
    parts = (
        texts.transform(map_batches, count, "part int, steps binary, counts binary").filter(F.length("steps") > 0)
        .repartition("part").sortWithinPartitions("part")
        .transform(map_batches, _frequent_places(least), "part int, bits binary")
        .collect()  # TABLE_PARTS rows of 8 KB
    )
    bits = np.zeros((TABLE_PARTS, PLACES // TABLE_PARTS // MERGED // 8), np.uint8)
    for row in parts:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def phrase_counts(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``(lang, n)``, all words of each language, and ``(lang, prefix, next, phrase, size, f)``, its frequent phrases.

    A phrase of ``size`` words is a ``prefix`` and the word ``next``; ``f`` counts
    its occurrences, overlaps included, and is ``least`` or more.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = _numbered(_all_stripes(_likely_frequent(texts, longest, least), longest, buckets))
    stripes = texts.transform(map_batches, count, "bucket int, lang string, prefix string, next string, counts string")
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    merged = (
        # Dealt by bucket: merging the entries needs no second shuffle.
        stripes.repartitionById(buckets, "bucket")
        .select("bucket", "lang", F.inline(F.arrays_zip(*(F.split(c, "\n") for c in ("prefix", "next", "counts")))).alias("prefix", "next", "counts"))
        .select("bucket", "lang", "prefix", F.inline(F.arrays_zip(F.split("next", " "), F.split("counts", " "))).alias("next", "count"))
        .groupBy("bucket", "lang", "prefix", "next").agg(F.sum(F.col("count").cast("long")).alias("f"))
        .filter((F.col("f") >= least) | ((F.col("prefix") == "") & (F.col("next") == "")))
        .select("lang", "prefix", "next", phrase.alias("phrase"), "f").withColumn("size", size)
    )
    merged = stored(merged, "phrase-stripes")
    return merged.filter("size = 0").select("lang", F.col("f").alias("n")), merged.filter("size > 0")


def collocations(documents: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at ``.,;:!?`` and line ends; words are what spaces
    and tabs leave, with A-Z as a-z.  ``a`` counts the phrase, and ``l`` and ``r``
    its two parts at the cut where they hold together least: ``score`` is
    ``2,000,000 * a / (l + r)``, rounded down.  Phrases rarer than ``LEAST_COUNT``
    are no candidates, and those that mostly occur inside a longer candidate go.
    Equal scores go to the more frequent phrase, then to the smaller one by its
    bytes.  ``n`` counts all words of the language.

    A null ``lang`` counts as ``und`` and a null text as empty; repeated rows
    count each time.  Without frequent phrases there are no rows.
    """
    totals, phrases = phrase_counts(documents)
    longer = phrases.filter("size > 2")
    words = F.split("phrase", " ")
    # An occurrence in a much longer phrase is one in a phrase that is a word longer, too.
    kept_by = (
        longer.select("lang", F.col("prefix").alias("phrase"), "f")
        .union(longer.select("lang", F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " "), "f"))
        .groupBy("lang", "phrase").agg(F.max("f").alias("longest_lasting"))
    )
    candidates = (
        phrases.filter("size > 1").join(kept_by, ["lang", "phrase"], "left")
        .filter(F.coalesce(100 * F.col("longest_lasting") < SUBSUMED * F.col("f"), F.lit(True)))
        .select("lang", "phrase", "size", F.col("f").alias("a"))
    )
    known = phrases.filter(F.col("size") < LONGEST)
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"),
    )
    wide = [F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")]
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .withColumn("wide", F.struct((wide[0] * SCALE).alias("top"), (wide[1] + wide[2]).alias("bottom")))
        .withColumn("score", F.expr("wide.top div wide.bottom"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
