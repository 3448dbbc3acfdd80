"""Operators that judge or change single documents, on odd rows and against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ratingkit.llm.licenses import license_labels
from ratingkit.llm.line_chunks import line_chunks, remove_repeated_chunks
from ratingkit.llm.mixing import mix_sources, temperature_exponent
from ratingkit.llm.quality import quality_rules
from tests.llm.corpus import by_id, frame, odd_documents, sentence


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    threes = list(zip(words, words[1:], words[2:]))
    often = Counter(threes)
    covered = {k + j for k, three in enumerate(threes) if often[three] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics_and_verdict(spark):
    clean = [(100 + k, sentence(k % 7, 60) + " the end", "en", "a", None) for k in range(40)]
    junk = [(200 + k, "$$$ ".join(sentence(k, 70).split()) + "\n$$$\n$$$", "en", "a", None) for k in range(9)]
    repeats = [(300, "a b c d " * 30, "en", "a", None), (301, "a b c\n" * 3 + sentence(50, 60), "en", "a", None)]
    rows = clean + junk + repeats + odd_documents()
    trusted = spark.createDataFrame([(100 + k,) for k in range(0, 40, 2)] + [(None,)], "doc_id long")
    df = frame(spark, rows).selectExpr("*", "'x' kept", "'y' score")
    got = quality_rules(df, trusted).collect()
    assert len(got) == len(rows)
    for row in got:
        want = _statistics(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)
    kept = {row.doc_id: row.kept for row in got}
    assert all(kept[row[0]] for row in clean)
    assert quality_rules(df, trusted).filter("kept").count() == sum(row.kept for row in got)
    assert quality_rules(df.limit(0), trusted).count() == 0


def test_junk_scores_below_trusted_text(spark):
    clean = [(k, sentence(k % 5, 60), None, None, None) for k in range(200)]
    junk = [(1000 + k, sentence(k % 5, 60).upper(), None, None, None) for k in range(60)]
    trusted = spark.createDataFrame([(k,) for k in range(0, 200, 2)], "doc_id long")
    got = by_id(quality_rules(frame(spark, clean + junk), trusted))
    assert all(got[row[0]].kept for row in clean) and not any(got[row[0]].kept for row in junk)


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "\n".join(sentence(900 + k, 12) for k in range(40))
    own = {k: "\n".join(sentence(10 * k + j, 12) for j in range(6)) for k in range(1, 6)}
    rows = [(k, f"{own[k]}\n{passage}\n{own[k][::-1]}" if k > 1 else f"{passage}\n{own[k]}", None, None, None) for k in own]
    got = by_id(remove_repeated_chunks(frame(spark, rows)))
    assert got[1].text == rows[0][1] and got[1].n_removed == 0
    for k in range(2, 6):
        left = [line for line in passage.split("\n") if line in got[k].text]
        assert len(left) <= 12 and got[k].n_removed >= 1
        assert all(line in got[k].text for line in own[k].split("\n")[:4])


def test_chunks_end_with_two_lines_and_enough_words():
    assert all(line_chunks(text) == {} for text in (b"", b"\n", b"a", b"a\nb", b"a\n\nb\n", b"word " * 99))
    lines = [b"word " * n for n in (3, 30, 0, 5, 5, 5, 5, 5, 1)]
    assert {first: last for first, (last, _) in line_chunks(b"\n".join(lines)).items()} == {0: 1, 1: 2, 3: 6, 4: 7}


def test_no_passage_of_twenty_words_is_left_twice(spark):
    rng = random.Random(2)
    shared = [sentence(k, rng.randint(1, 14)) for k in range(60)]
    texts = {}
    for doc in range(150):
        start = rng.randrange(55)
        lines = [sentence(1000 + 30 * doc + j, rng.randint(1, 25)) for j in range(6)]
        texts[doc] = lines[:3] + shared[start : start + rng.randrange(12)] + lines[3:]
    got = by_id(remove_repeated_chunks(frame(spark, [(doc, "\n".join(lines), None, None, None) for doc, lines in texts.items()])))

    def passages(lines):
        for i in range(len(lines)):
            for j in range(i + 2, len(lines) + 1):
                if len(" ".join(lines[i:j]).split()) >= 20:
                    yield tuple(lines[i:j])
                    break

    seen = set()
    for doc, lines in texts.items():
        left = got[doc].text.split("\n")
        assert not seen.intersection(passages(left))
        assert set(lines) - set(left) <= set(shared)
        seen.update(passages(lines))


def test_a_short_passage_is_found_wherever_it_stands(spark):
    passages = [[sentence(1000 + 10 * p + k, 50 // n + 1) for k in range(n)] for p, n in enumerate((2, 3, 4, 5, 8))]
    rows, own = [], {}
    for p, passage in enumerate(passages):
        for copy in range(6):
            doc = 10 * p + copy
            own[doc] = [sentence(5000 + 20 * doc + j, 9) for j in range(8)]
            rows.append((doc, "\n".join(own[doc][:copy] + passage + own[doc][copy:]), None, None, None))
    got = by_id(remove_repeated_chunks(frame(spark, rows)))
    for doc, lines in own.items():
        assert set(lines) <= set(got[doc].text.split("\n"))
        assert (got[doc].n_removed == 0) == (doc % 10 == 0)
        assert doc % 10 == 0 or got[doc].n_removed >= 2


def test_passages_of_odd_rows(spark):
    twice = "\n".join(sentence(k, 15) for k in range(8))
    rows = [*odd_documents(), (20, twice, None, None, None), (20, twice, None, None, None), (21, twice, None, None, None)]
    df = frame(spark, rows).selectExpr("*", "'x' n_removed")
    out = remove_repeated_chunks(df)
    got = out.collect()
    assert len(got) == len(rows) and out.columns == df.columns
    assert [r.text for r in got if r.doc_id == 20] == [twice, twice]
    assert len(by_id(out)[21].text.split()) < 15 * 8 / 2
    assert by_id(out)[4].text is None and by_id(out)[5].text == ""
    assert remove_repeated_chunks(df.limit(0)).count() == 0


def test_mixing_reaches_its_targets(spark):
    sizes = {"a": 600, "b": 100, "c": 50}
    rows = [(1000 * n + k, sentence(k, 20), None, name, None) for n, (name, size) in enumerate(sizes.items()) for k in range(size)]
    mixed = mix_sources(frame(spark, rows), repetition=3.0)
    tokens = {r.source: (r.t, r.w) for r in mixed.groupBy("source").agg({"n_tokens": "sum", "weight": "max"}).toDF("source", "a", "b").selectExpr("source", "cast(greatest(a, b) as double) t", "least(a, b) w").collect()}
    total = sum(t for t, _ in tokens.values())
    assert all(abs(t / total - w) < 0.02 for t, w in tokens.values())
    assert abs(tokens["c"][0] / (50 * 20) - 3) < 0.1 and tokens["a"][0] == 600 * 20
    assert mixed.select("doc_id").distinct().count() == len(rows)


def test_exponent_meets_an_entropy(spark):
    values = [0.7, 0.2, 0.1]
    shares = spark.createDataFrame([(x,) for x in values], "share double")
    exponent = temperature_exponent(shares, entropy=1.0)
    power = [x**exponent for x in values]
    weights = [x / sum(power) for x in power]
    assert abs(-sum(w * math.log(w) for w in weights) - 1.0) < 1e-3
    assert temperature_exponent(shares, entropy=9.0) == 0.0 and temperature_exponent(shares, repetition=1e9) == 0.0


def test_mixing_odd_rows(spark):
    df = frame(spark, odd_documents()).selectExpr("*", "'x' copy", "'y' weight")
    got = mix_sources(df, repetition=2.0)
    assert got.filter("copy = 0").count() == len(odd_documents())
    assert mix_sources(df.limit(0), repetition=2.0).count() == 0


def test_licenses(spark):
    filler = sentence(1, 40)
    rows = [
        (1, f"{filler}\nCC BY, CC-BY and ccby. All Rights\tReserved!", None, None, None),
        (2, f"{filler} Released under the MIT License. {filler}", None, None, None),
        (3, "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated documentation files", None, None, None),
        (4, "released under the moon", None, None, None),
        *((k + 10 if k else None, *rest) for k, *rest in odd_documents()),
    ]
    out = license_labels(frame(spark, rows).selectExpr("*", "'x' labels"))
    got = by_id(out)
    assert out.count() == len(rows)
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 40, 46, "cc-by,reserved")
    assert got[2].labels == got[3].labels == "mit" and got[2].base_labels == "" and got[2].score == 1.0 and got[3].score >= 0.9
    assert got[4].labels == "" and got[4].score == 0 and got[4].first_word is None
    assert got[14].n_words == 0 and got[20].n_words == 6
    assert license_labels(frame(spark, [])).count() == 0
