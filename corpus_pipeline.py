"""From raw documents to token ids: the stages of the corpus pipeline.

Every stage takes the session, the documents that the stage before kept and
the folder of the tables.  All but the last return the columns of documents;
the last adds the token ids.

Any column may be null.  An empty table passes all stages and stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.line_chunks import remove_repeated_chunks
from ratingkit.llm.mixing import mix_sources
from ratingkit.llm.near_text import near_duplicates
from ratingkit.llm.byte_bpe import encode_texts
from ratingkit.llm.quality import quality_rules
from ratingkit.llm.queries import byte_vocabulary, trusted_documents
from ratingkit.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep.

    Null, empty and very short texts go; rows that repeat a document are judged alike.
    """
    return quality_rules(docs, trusted_documents(spark, sf_dir)).filter("kept").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; a document of which nothing is left goes.

    Null and empty texts pass, and rows that repeat a document whole stay alike.
    """
    cleaned = remove_repeated_chunks(docs).filter(r"n_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id.

    Documents without words are like no other and pass, as do those without an
    id.  Rows with one ``doc_id`` stay or go together.
    """
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to one and a half times.

    Documents without a source count as one source; repeated rows count each time.
    """
    return mix_sources(docs, repetition=1.5).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids in ``ids``; null and empty texts have none."""
    return encode_texts(docs, byte_vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written as Parquet before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
