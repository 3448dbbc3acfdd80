"""The corpus operators applied to whole tables: functions of ``(spark, folder)``.

Vocabulary files are taken from the folder in the environment variable
``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from ratingkit.llm.collocations import collocations
from ratingkit.llm.licenses import license_labels
from ratingkit.llm.line_chunks import remove_repeated_chunks
from ratingkit.llm.metric_join import linked_vectors
from ratingkit.llm.mixing import mix_sources
from ratingkit.llm.near_text import near_duplicates
from ratingkit.llm.quality import quality_rules
from ratingkit.llm.resharding import reshard, write_blocks
from ratingkit.llm.secrets import find_secrets
from ratingkit.llm.token_alignment import align_tokens
from ratingkit.llm.token_files import id_checksums, read_token_files, write_token_files
from ratingkit.llm.warc import payload_chunks, read_archives, write_archives
from ratingkit.storage import run_folder


def _vocabulary(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_vocabulary(path: str | None = None) -> list[bytes]:
    """The tokens of a byte-level vocabulary by rank."""
    return read_ranks(_vocabulary(path, "byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, and which one of each group stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def document_token_files(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's token ids to ORC files and report, from the files, where each document lies."""
    out = run_folder(spark, "token-files")
    json = Path(_vocabulary(vocabulary, "byte_bpe_50k.json")).read_text(encoding="utf-8")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), json, out)
    return id_checksums(read_token_files(spark, out))


def byte_bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document under a byte-level vocabulary and what they decode to, as digests."""
    tokens = byte_vocabulary(ranks)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, tokens).select("doc_id", "ids")
    return decode_ids(encoded, tokens).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as of good quality and not toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like trusted ones, with the statistics behind the verdict."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return quality_rules(documents, trusted_documents(spark, folder)).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the multi-line passages that occur earlier in the corpus."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(documents)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run sees, and how often, when no source may be repeated over twice."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents, repetition=2.0).drop("text")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings lie so close together that their records are near copies."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or quotes."""
    return license_labels(spark.read.parquet(f"{folder}/documents.parquet"))


def resharded_documents(spark: SparkSession, folder: str, old: int = 12, new: int = 16) -> DataFrame:
    """Deal documents that lie in ``old`` shards, by a hash of their id, to ``new`` shards of equal row counts."""
    blocks = run_folder(spark, "resharding-blocks")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    write_blocks(documents, F.pmod(F.xxhash64("doc_id"), F.lit(old)), blocks)
    return reshard(spark, blocks, new).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and list the records that the archives hold."""
    out = run_folder(spark, "warc")
    files = write_archives(payload_chunks(spark.read.parquet(f"{folder}/pages.parquet")), out)
    records = read_archives(files, out, payloads=False).filter("last")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary lie to each other in every document."""
    first = Path(vocabularies or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    second = Path(vocabularies or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), first, second)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials, in known notations or in the format of those."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
