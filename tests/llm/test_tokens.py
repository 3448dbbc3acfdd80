from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ratingkit.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from ratingkit.llm.pretokens import SPLIT_PATTERN
from ratingkit.llm.token_files import id_checksums, read_token_files, write_token_files
from tests.llm.corpus import frame, odd_documents


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_the_library_and_decodes(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    tokens = read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    df = frame(spark, odd_documents()).selectExpr("*", "'x' ids", "'y' decoded")
    rows = decode_ids(encode_texts(df, tokens), tokens).collect()
    assert len(rows) == len(odd_documents())
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_texts(df.limit(0), tokens).count() == 0


def test_ranks_with_gaps_are_refused(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"a") + b" 0\n" + base64.b64encode(b"b") + b" 2\n")
    with pytest.raises(ValueError):
        read_ranks(str(path))


def test_token_files_hold_all_ids_in_order(spark, folder, tmp_path):
    vocabulary = open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8").read()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    write_token_files(frame(spark, odd_documents()).repartition(5), vocabulary, f"{tmp_path}/out")
    tokens = read_token_files(spark, f"{tmp_path}/out")
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in id_checksums(tokens).collect()}
    texts, at = {row[0]: row[1] for row in odd_documents()}, 0
    rows = sorted(tokens.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((row[0] for row in odd_documents()), key=lambda k: (k is not None, k))
    for row in rows:
        assert row.ids == [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert row.start == at and row.n_tokens == len(row.ids)
        assert sums[row.doc_id, row.start] == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        at += row.n_tokens


def test_token_files_of_an_empty_table(spark, folder, tmp_path):
    vocabulary = open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8").read()
    write_token_files(frame(spark, []), vocabulary, f"{tmp_path}/out")
    assert read_token_files(spark, f"{tmp_path}/out").count() == 0
