"""Quality rules: text statistics and a log-likelihood ratio against trusted documents.

Everything is built-in DataFrame functions on one row at a time; the only
shuffle is the count of hashed n-grams, which has one row for each bucket and
task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words and word pairs are hashed into this many buckets.
BUCKETS = 1 << 16
#: Weights are whole multiples of this share of a nat, so that sums do not depend on their order.
UNIT = 10_000
#: Counts added to either side of a bucket's ratio: a rare n-gram says little.
PRIOR = 2.0
#: At most this many trusted documents fit the target; the choice is by a hash of the id.
MOST_TRUSTED = 20_000
#: Documents whose mean log-likelihood ratio (nats for each n-gram) is lower are rejected.
LEAST_SCORE = -0.15

_SPACE = r"[\x20\x09-\x0D]"


def _word_hashes(text: Column) -> Column:
    words = F.filter(F.split(text, _SPACE + "+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _windows(hashes: Column, size: int) -> Column:
    """Hashes of ``size`` neighbouring words, by the place of the first."""
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(hashes[i + j] for j in range(size))))


def _buckets(documents: DataFrame) -> DataFrame:
    hashed = F.concat(F.col("hashes"), _windows(F.col("hashes"), 2))
    return documents.withColumn("buckets", F.transform(hashed, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")))


def target_weights(documents: DataFrame, trusted: DataFrame) -> list[int]:
    """A weight for each bucket: the logarithm of its trusted count over the count to expect, in ``1 / UNIT`` nats.

    ``trusted`` holds ``doc_id`` of documents of good quality; a bounded sample
    of them (``MOST_TRUSTED``) is counted.  The raw corpus is all ``documents``.
    """
    chosen = (
        trusted.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED)
    )
    flagged = documents.select("doc_id", _word_hashes(F.col("text")).alias("hashes")).join(
        F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left"
    )
    counts = (
        _buckets(flagged)
        # Not explode(): the filter that it implies would compute the word hashes once for every word.
        .select("trusted", F.explode_outer("buckets").alias("bucket"))
        .filter("bucket is not null")
        .groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count(F.lit(1)).alias("raw"))
        .collect()  # BUCKETS rows at most
    )
    share = sum(row.target for row in counts) / max(1, sum(row.raw for row in counts))
    weights = [0] * BUCKETS
    for row in counts:
        weights[row.bucket] = round(UNIT * math.log((row.target + PRIOR) / (row.raw * share + PRIOR)))
    return weights


def quality_rules(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``documents`` with statistics, ``score`` and the verdict ``kept``.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``base_failed`` (fewer than 50 words, or over half of them in repeated
    three-word windows), ``score`` (the mean weight of the words and word pairs,
    in nats; 0 without words) and ``kept``.  Columns of these names in
    ``documents`` are replaced.  A null text counts as empty and is rejected.
    """
    weights = target_weights(documents, trusted)
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<int>")
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]
    kept = [c for c in documents.columns if c.lower() not in added]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    own = documents.select(F.struct(*kept).alias("own"), text.alias("text"))
    counted = own.select(
        "own",
        _word_hashes(F.col("text")).alias("hashes"),
        F.length(F.regexp_replace("text", _SPACE + "+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    counted = _buckets(counted).withColumn("threes", _windows(F.col("hashes"), 3))
    repeated = F.size("threes") > F.size(F.array_distinct("threes"))
    sorted_threes = F.when(
        repeated, F.sort_array(F.transform("threes", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    )
    counted = counted.select(
        "own",
        F.size("hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        sorted_threes.alias("sorted"),
        F.aggregate("buckets", F.lit(0).cast("long"), lambda total, b: total + table[b]).alias("total"),
        F.size("buckets").alias("n_grams"),
    )
    there = F.col("sorted")
    twice = F.filter(
        there,
        lambda x, i: ((i > 0) & (F.get(there, i - 1)["x"] == x["x"])) | F.coalesce(F.get(there, i + 1)["x"] == x["x"], F.lit(False)),
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    n_repeat = F.when(there.isNull(), F.lit(0)).otherwise(covered).cast("long")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    score = F.when(F.col("n_grams") > 0, F.col("total") / F.col("n_grams") / UNIT).otherwise(F.lit(0.0))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # A filter on the result stops at the generator. Moved below, it would compute the word arrays once for every word.
    once = F.explode_outer(F.array(F.struct(*figures, score.alias("score"))))
    return (
        counted.withColumn("n_repeat_words", n_repeat)
        .select("own", once.alias("found"))
        .select("own.*", *(f"found.{name}" for name in figures), "found.score")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))
    )
