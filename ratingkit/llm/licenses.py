"""Licence notices in texts, found by diagonal voting.

Every run of three words of a text is joined to the places where the same run
stands in a notice.  A notice that occurs in a text gives many matches with the
same offset between the two, so matches vote for offsets (diagonals).  A word
put in or left out moves the offset by one, so neighbouring diagonals are
merged.  Spans with enough votes are compared with the notice word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.batches import slices
from ratingkit.llm.words import hashes, windows
from ratingkit.llm.workers import map_batches

#: Phrases that are found exactly, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Common licence notices by label.
NOTICES = {
    "apache-2.0": [
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ],
    "cc-by-nc": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "gpl": [
        "licensed under the gnu general public license",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ],
}

RUN = 3
#: Offsets so near to each other are one occurrence.
SLACK = 3
#: The share of a notice's words that an occurrence has, in order.
LEAST_SCORE = 0.9

_LETTERS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(_LETTERS).split()


def _notices() -> list[tuple[str, list[bytes]]]:
    return [(label, text.encode().split()) for label, texts in sorted(NOTICES.items()) for text in texts]


def _least_votes(n_words: int) -> int:
    """Runs that are left of a notice when as many words differ as may."""
    return max(1, n_words - RUN + 1 - RUN * int(n_words * (1 - LEAST_SCORE) + 1e-9))


def _notice_runs(spark: SparkSession) -> DataFrame:
    rows = [
        (int(run), number, place, len(text), _least_votes(len(text)))
        for number, (_, text) in enumerate(_notices())
        for place, run in enumerate(windows(hashes(text), RUN).view("int64").tolist())
    ]
    return spark.createDataFrame(rows, "run long, notice int, place int, length int, least int")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        runs = [windows(hashes(words(text)), RUN).view("int64") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["doc_id", "version"]).columns, pa.array(runs, pa.list_(pa.int64()))], ["doc_id", "version", "runs"]
        )


def _places(found: list[bytes]) -> list[tuple[int, str]]:
    """Where the exact phrases start, in words, and their labels."""
    text, places = b" " + b" ".join(found) + b" ", []
    for phrase, label in PHRASES.items():
        wanted, at = b" " + phrase.encode() + b" ", -1
        counted = number = 0
        while (at := text.find(wanted, at + 1)) >= 0:
            number += text.count(b" ", counted, at)
            counted = at
            places.append((number, label))
    return places


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    notices = _notices()
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in slices(batches, "text"):
        rows = []
        for doc_id, text, spans in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "spans"))):
            found = words(text)
            places = _places(found)
            base, score = {label for _, label in places}, float(bool(places))
            labels = set(base)
            for span in spans or []:
                label, notice = notices[span["notice"]]
                part = found[max(0, span["first"]) : span["last"] + len(notice)]
                matcher = SequenceMatcher(None, notice, part, autojunk=False)
                same = sum(block.size for block in matcher.get_matching_blocks()) / len(notice)
                if same >= LEAST_SCORE:
                    labels.add(label)
                    score = max(score, same)
            starts = [place for place, _ in places]
            rows.append(
                (doc_id, len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score)
            )
        kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def license_labels(documents: DataFrame) -> DataFrame:
    """One row per document: its words, exact licence phrases, all licence labels and a score.

    ``n_base`` counts the places of exact phrases, ``first_word`` and
    ``last_word`` are the smallest and largest of them (null without any),
    ``base_labels`` their labels; ``labels`` adds those of the notices found by
    voting.  ``score`` is the share of words that the best notice has in common
    with its span, 1 for an exact phrase and 0 without any label.  A null text
    counts as empty.  Repeated rows each get their own result.
    """
    texts = documents.select(
        "doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version"), F.col("text").cast("binary").alias("text")
    )
    matches = (
        texts.transform(map_batches, _runs, "doc_id long, version long, runs array<long>")
        .select("doc_id", "version", F.posexplode("runs").alias("at", "run"))
        .join(F.broadcast(_notice_runs(documents.sparkSession)), "run")
    )
    diagonals = matches.groupBy("doc_id", "version", "notice", "least", (F.col("at") - F.col("place")).alias("offset")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    along = Window.partitionBy("doc_id", "version", "notice").orderBy("offset")
    apart = F.coalesce(F.col("offset") - F.lag("offset").over(along) > SLACK, F.lit(True))
    spans = (
        diagonals.withColumn("new", apart.cast("int"))
        .withColumn("group", F.sum("new").over(along))
        .groupBy("doc_id", "version", "notice", "group")
        .agg(F.sum("votes").alias("votes"), F.max("least").alias("least"), F.min("offset").alias("first"), F.max("offset").alias("last"))
        .filter("votes >= least")
        .groupBy(F.col("doc_id").alias("d"), F.col("version").alias("v"))
        .agg(F.collect_list(F.struct("notice", "first", "last")).alias("spans"))
    )
    return (
        texts.join(spans, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left")
        .select("doc_id", "text", "spans")
        .transform(
            map_batches, _scan,
            "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
        )
    )
