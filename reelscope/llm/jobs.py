"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (exact_dedup, language, licenses, mixing, passages, pieces, similar_vectors, simhash, spelling, token_counts,
                           top_k, toxicity, whitening)
from reelscope.sources.tables import read_table

SOURCE_WEIGHTS = [1, 2, 3]
MAX_PASSES = 3
CONTEXT_TOKENS = 2048
TOXIC_FROM = 0.3
SAME_DIRECTION = 0.95


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder, which every executor has at the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A fixed fold of each document by its id, for held-out measurements."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    vectors = top_k.integer_vectors(read_table(spark, base, "embeddings"), scale=1024)
    return top_k.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Group embeddings with nearly the same direction and name the one of each group that stays."""
    return similar_vectors.near_vectors(read_table(spark, base, "embeddings"), SAME_DIRECTION)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 principal components of every embedding, each scaled to variance 1."""
    vectors = top_k.integer_vectors(read_table(spark, base, "embeddings"), scale=64)
    return whitening.whiten(vectors.withColumn("vector", F.transform("vector", lambda x: x + 1_000_000)), components=32)


def rare_spellings(words: DataFrame) -> DataFrame:
    """Name the common form of each rarer spelling among ``word`` rows: words of 7 letters or more that occur twice or more."""
    counts = words.where(F.length("word") >= 7).groupBy("word").agg(F.count("*").alias("n")).where("n >= 2")
    return spelling.spelling_variants(counts, factor=10)


def document_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Group the spelling variants of the documents' words."""
    return rare_spellings(spelling.word_runs(read_table(spark, base, "documents"), least=7))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every copy of a passage that several documents share, and whether it is to be removed."""
    return passages.shared_passages(read_table(spark, base, "documents"))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents with its licence family."""
    return licenses.license_notices(read_table(spark, base, "documents"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Group documents with equal texts and name the one of each group that stays."""
    return exact_dedup.copy_groups(read_table(spark, base, "documents"))


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in four bits or fewer."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), shingle_words=4, radius=4)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Take each source's share of the training run and put the documents in training order."""
    mixed = mixing.mix(read_table(spark, base, "documents"), SOURCE_WEIGHTS, MAX_PASSES)
    first = F.get("positions", F.lit(0))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", "positions", first.alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Count each document's tokens and mark those that exceed the context length."""
    return token_counts.count_tokens(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), CONTEXT_TOKENS)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Name each document's language, learned from two thirds of the labelled documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", (fold(3) == 1).alias("held_out"))
    prototypes = language.language_prototypes(docs.where("not held_out"))
    return (language.identify_languages(docs.drop("lang"), prototypes)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))


def sampled_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """One reproducible sampled segmentation of every document, checked to decode to its text."""
    return pieces.segment_documents(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score each document's toxicity and list its toxic passages, learned from three quarters of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, base, "labels").where(fold(4) != 2))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_passages")
