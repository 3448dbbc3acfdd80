"""Aligned tokens against the libraries and a plain count over all documents."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ratingkit.llm import token_alignment
from ratingkit.llm.perfect_hash import PerfectHash
from ratingkit.llm.token_files import _shown_bytes
from tests.llm.corpus import frame, odd_documents

TEXTS = [
    "a▁b", "tabs\tand\r\nline ends \n \n  here  ", " ", "  ", "\n", "x\n  y\r z", "=" * 300 + " ====", "nb sp 　wide \x85 \x1c z", "\x00 zero",
    "<s> </s> <unk> <0x41>", "don't we'll 12345 67", "}\r\n}\r", "é́ ẞ ŉ ﬁ Å", "code(){\r\n\treturn;\r\n}", "end\n",
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def expected(rows, first, second):
    a_coder, b_coder = Tokenizer.from_str(first), sentencepiece.SentencePieceProcessor(model_proto=second)
    a_coder.encode_special_tokens = True
    shown = {character: byte for byte, character in _shown_bytes().items()}

    def piece(i):
        p = b_coder.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode()

    groups = []
    for _, text in rows:
        a = a_coder.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_coder.encode(text) if text else []
        a_bytes = [bytes(shown[c] for c in a_coder.id_to_token(i)) for i in a]
        b_bytes = [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            groups.append([])
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        found, i, j = [], 0, 0
        a_place, b_place = ({end: n for n, end in enumerate(ends, 1)} for ends in (a_ends, b_ends))
        for end in sorted(set(a_ends) & set(b_ends)):
            m, n = a_place[end], b_place[end]
            found.append((a[i:m], b[j:n]))
            i, j = m, n
        groups.append(found)
    counts = Counter(pair for found in groups for pair in {p for g in found for p in product(*g)})
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for (doc_id, _), found in zip(rows, groups):
        links = [p for g in found for p in product(*g)]
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        yield (
            doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), hashlib.sha256(listed.encode()).hexdigest() if found else "",
        )


def key(row):
    return (row[0] is None, *map(str, row))


def test_alignment_equals_the_libraries(spark, vocabularies, monkeypatch):
    rows = [(row[0], row[1]) for row in odd_documents()] + list(enumerate(TEXTS, 100))
    df = frame(spark, [(*row, 1, "x") for row in rows], "doc_id long, text string, n_best int, hash string").repartition(3)
    wanted = sorted(expected(rows, *vocabularies), key=key)
    assert sorted(map(tuple, token_alignment.align_tokens(df, *vocabularies).collect()), key=key) == wanted
    # The same in several rounds, each with the counts of a few pairs.
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 30_000)
    assert sorted(map(tuple, token_alignment.align_tokens(df, *vocabularies).collect()), key=key) == wanted
    assert token_alignment.align_tokens(df.limit(0), *vocabularies).count() == 0


def test_perfect_hash_numbers_all_keys_without_gaps():
    for n in (0, 1, 2, 50_000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False)
        number = PerfectHash(keys)
        assert len(number) == n and sorted(number(keys)) == list(range(n))
        assert len(number(np.arange(5))) == 5
