"""Exact de-duplication of texts with the most copied texts handled apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.storage import saved

WHITE_SPACE = r"[\x20\x09-\x0D]"

# Digests that the frequency summary tracks and the most it may report as
# frequent.  Both bound what is broadcast, whatever the size of the corpus.
TRACKED = 4096
MOST_FREQUENT = 1000


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, text_sha256, length``: texts differing only in ASCII white space share a digest."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
        F.length(text).alias("length"),
    )


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that may belong to over one row in ``MOST_FREQUENT``.

    ``approx_top_k`` keeps a Misra-Gries summary per task and merges the
    summaries, so no task holds more than ``TRACKED`` counters.
    """
    summary = digests.agg(
        F.expr(f"approx_top_k(text_sha256, {MOST_FREQUENT}, {TRACKED})").alias("top"),
        F.count("*").alias("total"),
    )
    return (summary.select("total", F.explode("top").alias("entry"))
            .where(F.col("entry.count") * MOST_FREQUENT > F.col("total"))
            .select(F.col("entry.item").alias("text_sha256")))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every row's group of equal texts and the row of it that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, text_key``, one
    row per input row; ``text_key`` is a hash of the original text.  The
    longest original text stays, then the smallest ``doc_id``.  Null texts
    count as empty, so they are copies of each other.  Repeated rows with one
    ``doc_id`` and one text count as copies and stay or go together.  A null
    ``doc_id`` sorts first.  Other columns are ignored.

    Frequent texts are counted exactly with map-side sums and their winners
    (``MOST_FREQUENT`` rows at most) are broadcast, so their rows are never
    shuffled.  Only the remaining digests meet in a shuffle.
    """
    digests = saved(text_digests(docs))
    best = F.struct((-F.col("length")).alias("shortness"), "doc_id")
    frequent = frequent_digests(digests)
    winners = saved(
        digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min(best).alias("best"), F.count("*").alias("group_size")))
    copied = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
              .withColumns({"best": F.min(best).over(group), "group_size": F.count("*").over(group)}))
    return copied.unionByName(others).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("length") == -F.col("best.shortness"))).alias("kept"),
        "text_sha256",
        "text_key",
    )
