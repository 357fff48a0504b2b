"""Named corpus queries; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import (
    chat,
    encoding,
    language_model,
    licenses,
    minhash,
    mixing,
    quality,
    quality_classifier,
    simhash,
    suffixes,
    toxicity,
)
from marketflow.session import stored

#: Target weights of the training mix: domains, then languages within them.
MIX_WEIGHTS = {
    ("web",): 5.0, ("books",): 3.0, ("reference",): 2.0,
    ("web", "en"): 6.0, ("web", "de"): 2.0, ("web", "fr"): 2.0, ("web", "es"): 2.0,
    ("books", "en"): 4.0, ("books", "de"): 2.0, ("books", "fr"): 2.0, ("books", "es"): 2.0,
}
MIX_SHARE = 0.9


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of each document."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def source_domain() -> Column:
    """The domain of a numbered source: every third is books or reference, the rest web."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d+)$", 1).try_cast("int") % 6
    return F.when(number == 2, "books").when(number == 5, "reference").otherwise("web")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_documents(spark, data_dir))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the training mix, with how often each is used."""
    mixed = mixing.mix(_documents(spark, data_dir), MIX_WEIGHTS, source_domain(), MIX_SHARE)
    return mixed.select("doc_id", source_domain().alias("domain"), "lang", "source",
                        mixing.words("text").alias("n_tokens"), "copies")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    report = quality.quality_report(_documents(spark, data_dir))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rules")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.find_notices(_documents(spark, data_dir))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations that no longer one contains, as training text."""
    return chat.render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from training."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where(_fold(4) != 2))
    score = F.col("toxicity.score")
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"), F.col("toxicity.offending").alias("offending"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model that a fifth of them is held out from."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = language_model.train(docs.where(_fold(5) != 1))
    return language_model.score(docs, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "lm.n_tokens", "lm.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that start earlier elsewhere."""
    cut = suffixes.remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                      F.sha2("repeats.kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether decoding them restores it."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    decoded = encoding.decode(encoding.encode(docs.withColumn("digest", F.xxhash64("text"))))
    return decoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens",
                          (F.xxhash64("text") == F.col("digest")).alias("restored"))


def minhash_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of every document and of an edited version of it, and its near-duplicate class."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    classes = stored(minhash.near_duplicate_classes(docs), "minhash-classes")
    return minhash.edit_sensitivity(docs, classes=classes)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good; a third of the labels is held out from training."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    model = quality_classifier.train(docs.where(_fold(3) != 1), labels.where(_fold(3) != 1))
    score = F.col("quality_score")
    return quality_classifier.score(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score"),
        (score >= quality_classifier.THRESHOLD).cast("int").alias("predicted"))
