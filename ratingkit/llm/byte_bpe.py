"""Byte-level BPE through a sentencepiece model made from the vocabulary's ranks.

Every byte is mapped to a printable character, so each vocabulary entry is a
piece of such characters.  Scored by its negative rank, sentencepiece merges
the pair with the lowest rank first, which is byte-level BPE.  Decoding maps
ids back to their bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from ratingkit.llm.batches import slices
from ratingkit.llm.pretokens import PretokenEncoder, id_lists
from ratingkit.llm.workers import map_batches

#: Bytes are shown as the characters from this code point on: letters, none of them a space.
_FIRST_CHARACTER = 0x4E00
_TO_CHARACTERS = {byte: chr(_FIRST_CHARACTER + byte) for byte in range(256)}


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def read_ranks(path: str) -> list[bytes]:
    """The entries of a rank file (a base64 token and its rank on each line), by rank from 0."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks must run from 0 without gaps")
    return [ranks[rank] for rank in range(len(ranks))]


def bpe_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ``rank + 1`` is the token of that rank."""
    model = sentencepiece_model_pb2.ModelProto()
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = 0, -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_characters(token), score=-rank, type=kinds.NORMAL)
    return model.SerializeToString()


#: Pre-tokens that a worker keeps between tasks, also while other steps use the executor's memory.
REMEMBERED = 250_000


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PretokenEncoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return PretokenEncoder(lambda piece: [found - 1 for found in processor.encode(_characters(piece.encode()))], REMEMBERED)


def encode_texts(documents: DataFrame, tokens: list[bytes], column: str = "ids") -> DataFrame:
    """``documents`` with the token ids of the whole ``text`` in ``column``.

    A null or empty text has no ids.  All other columns pass unchanged; one
    that already has the name ``column`` is replaced.
    """
    model = bpe_model(tokens)
    rows = documents.drop(column).withColumn(column, F.array().cast("array<int>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model)
        for batch in slices(batches, "text"):
            ids, counts = encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], id_lists(ids, counts)], batch.schema.names)

    return rows.transform(map_batches, run, rows.schema)


def decode_ids(encoded: DataFrame, tokens: list[bytes], ids: str = "ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the ids stand for in ``column``; null ids give no bytes."""
    rows = encoded.drop(column)
    schema = T.StructType([*rows.schema.fields, T.StructField(column, T.BinaryType())])
    whole = b"".join(tokens)
    ends = np.array([0, *accumulate(map(len, tokens))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array([whole[a:b] for a, b in zip(ends, ends[1:])], object)
        for batch in batches:
            lists = batch.column(ids)
            texts = [b"".join(table[own.values.to_numpy()]) if own.is_valid else b"" for own in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], schema.names)

    return rows.transform(map_batches, run, schema)
