"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter

from ratingkit.llm import collocations

WORDS = ["new", "york", "New", "city", "of", "the", "bank", "É t", "a.b", "x\x00y"]


def expected(rows, most):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        rows = []
        for p, a in candidates.items():
            inside = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * candidates[q] >= 80 * a for q in inside):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, n, p.decode(), -a, l, r, totals[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(found)


def texts(rng, n):
    cuts = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]
    return ["".join(rng.choice(WORDS) + rng.choice(cuts) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["en", "de", None, "und"]), text) for text in texts(rng, 400)]
    rows += [("en", None), (None, ""), ("en", "...")] + [("fr", "one two three four five")] * 30 + [("xx", "too few")] * 29
    documents = spark.createDataFrame([(*row, 1, "p") for row in rows], "lang string, text string, f int, phrase string").repartition(5)
    for most in (2000, 7):
        assert sorted(map(tuple, collocations.collocations(documents, most).collect())) == expected(rows, most)


def test_stripes_passed_on_in_parts_add_up(spark, monkeypatch):
    rows = [("en", "new york city of the bank")] * 40
    documents = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    monkeypatch.setattr(collocations, "HELD", 50)
    monkeypatch.setattr("ratingkit.llm.batches.SLICE_BYTES", 100)
    assert sorted(map(tuple, collocations.collocations(documents).collect())) == expected(rows, 2000)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).collect() == []


def test_many_words_of_two_languages_stay_apart(spark):
    # Of 800 words in all, many from both languages share a bucket.
    rows = [(lang, "".join(f"{lang}{i} x{i % 50}, " for i in range(400))) for lang in ("en", "de")] * 30
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(map(tuple, collocations.collocations(documents).collect())) == expected(rows, 2000)
