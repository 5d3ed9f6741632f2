"""The training-corpus pipeline: from raw documents to sampled pieces in training order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import exact_dedup, mixing, pieces, simhash, toxicity
from reelscope.llm.jobs import MAX_PASSES, SOURCE_WEIGHTS, TOXIC_FROM, tokenizer_file
from reelscope.llm.storage import saved
from reelscope.session import job_dir
from reelscope.sources.tables import read_table


def matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``docs``, each row as a struct ``row``, with what an operator found (``doc_id, text_key`` and more).

    Ids may be null or stand at several texts, so a row is known by its id and
    its text together.  In the struct, the columns of ``docs`` may have any name.
    """
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    return docs.select(F.struct("*").alias("row")).join(found, same, how)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects; it learns from the ``labels`` table."""
    model = toxicity.fit(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_documents(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, also where whole rows are repeated."""
    groups = exact_dedup.copy_groups(docs.select("doc_id", "text"))
    rest = matched(docs, groups.where("not kept").select("doc_id", "text_key"), "left_anti").select("row.*")
    repeated = saved(groups.where("kept and group_size > 1").groupBy("doc_id", "text_key").count()
                     .where("count > 1").select("doc_id", "text_key"))
    if repeated.isEmpty():
        return rest
    once = matched(rest, repeated, "left_semi").select("row.*").dropDuplicates(["doc_id", "text"])
    return matched(rest, repeated, "left_anti").select("row.*").unionByName(once)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle_words=4, radius=4)
    others = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return matched(docs, others.select("doc_id", "text_key"), "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in training order, each as often as its source's target takes it.

    The new column ``position`` tells the order, however the files are read
    later; it replaces one of that name.  Repeated rows share the places of one
    of them.
    """
    places = (mixing.mix(docs.select("doc_id", "text", "source"), SOURCE_WEIGHTS, MAX_PASSES).dropDuplicates(["doc_id", "text_key"])
              .select("doc_id", "text_key", F.explode("positions").alias("position")))
    return (matched(docs, places, "inner").orderBy("position", "doc_id")
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "position"), "position"))


def segmented(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a reproducible segmentation of every text into vocabulary pieces, and keep its ``position``."""
    return pieces.segment_documents(docs, tokenizer_file("piece_bpe_32k.model"), keep=tuple({"position"} & set(docs.columns)))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("pieces", segmented),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read again."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
