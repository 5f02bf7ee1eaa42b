"""One job per corpus operator, over the tables of a data folder and with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    decontamination, language, licenses, line_dedup, lm_scoring, mixing, nearest, passages, simhash, token_counts, toxicity, whitening,
)

#: The corpus mix: texts from 500 words on and shorter ones by halves, English twice as much as any other language.
MIX = {"domain": {"long": 1.0, "short": 1.0}, "lang": {"en": 2.0}}

WORDS = r"\S+"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is by a network that predicts every word from both sides."""
    encoded = lm_scoring.encode(_table(spark, sf_dir, "documents"))
    return lm_scoring.score(encoded, lm_scoring.count_words(encoded), lm_scoring.train(encoded))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document states or holds."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is to be toxic."""
    docs = _table(spark, sf_dir, "documents")
    return toxicity.score(docs, toxicity.train(docs, _table(spark, sf_dir, "labels")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document."""
    docs = _table(spark, sf_dir, "documents")
    return language.identify(docs, language.train(docs))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that at least ten documents share."""
    return line_dedup.digest(_table(spark, sf_dir, "documents"), min_docs=10, min_chars=1)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash and its group of near duplicates."""
    return simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"), shingle=3, distance=3)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item, with the item."""
    found = decontamination.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "item_id", F.col("start").alias("start_token"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    index, centre = nearest.build_index(_table(spark, sf_dir, "embeddings"))
    return nearest.search(index, centre, index.where("vec_id % 100 = 0"), count=10)


def mix_columns() -> tuple[Column, Column]:
    """A document's domain, by its length, and its number of words."""
    words = F.regexp_count("text", F.lit(WORDS))
    return F.when(words >= 500, "long").otherwise("short"), words


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are read, and in which epochs, for a corpus of half the words with the target weights."""
    chosen = mixing.choose(_table(spark, sf_dir, "documents"), *mix_columns(), weights=MIX, budget_share=0.5, max_epochs=4)
    return chosen.select("doc_id", *mixing.LEVELS, "tokens", "epoch")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    return passages.digest(_table(spark, sf_dir, "documents"), length=200)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """How many tokens each document has, and whether that is over ``limit``.

    ``tokenizer`` is the path of a tokenizer file, by default the one of 50,000 tokens in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_table(spark, sf_dir, "documents"), token_counts.load_tokenizer(path))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings on their 16 strongest components, each with variance 1."""
    return whitening.whiten(_table(spark, sf_dir, "embeddings"), count=16)
