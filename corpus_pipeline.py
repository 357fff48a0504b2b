"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last keep the columns of ``documents``, and further columns under any name.
Null and empty texts have no words, so the first stage drops them.  Rows that
repeat an id count as one document, of which the second stage keeps one row;
rows without an id are kept.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import encoding, mixing, quality, simhash, suffixes
from marketflow.llm.columns import with_others_aside
from marketflow.llm.queries import MIX_SHARE, MIX_WEIGHTS, source_domain
from marketflow.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good(docs)


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that other documents hold already; documents left without a word are dropped."""
    def cut(texts: DataFrame) -> DataFrame:
        kept = F.col("repeats.kept").cast("string")
        return (suffixes.remove_repeats(texts, whole_characters=True).withColumn("text", kept)
                .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.char_length("text").cast("long")))

    return with_others_aside(docs, ["doc_id", "text", "n_chars"], cut)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents by the target weights; a document is repeated for each epoch that uses it."""
    return with_others_aside(docs, ["doc_id", "text", "lang", "source"], lambda texts: mixing.repeat_copies(
        mixing.mix(texts, MIX_WEIGHTS, source_domain(), MIX_SHARE)))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents as vocabulary pieces."""
    return encoding.encode(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_distinct_documents),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
