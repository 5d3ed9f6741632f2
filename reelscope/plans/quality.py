"""Data-quality jobs over the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import quality as q
from reelscope.session import job_dir
from reelscope.sources.tables import read_table, table_path

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def ratings_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Ratings without exact repeats (all four columns equal, NULLs equal)."""
    return q.dedup_rows(read_table(spark, base, "ratings"))


def latest_rating_per_pair(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Upsert the ratings into a table keyed by (userId, movieId) and return it.

    The table lives at ``target`` (default: a folder for this input under the
    shared folder); each run merges into its newest complete version.
    """
    target = target or job_dir(spark, "latest_rating_per_pair", table_path(base, "ratings"))
    return q.upsert_latest(spark, read_table(spark, base, "ratings"), target)


def ratings_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write valid ratings and a quarantine with reasons; return the valid rows."""
    out_dir = out_dir or job_dir(spark, "ratings_validation", table_path(base, "ratings"))
    checked = q.validate_ratings(read_table(spark, base, "ratings"),
                                 read_table(spark, base, "movies"),
                                 read_table(spark, base, "users"))
    valid, _ = q.split_valid(checked, out_dir)
    return valid


def ratings_reference_check(spark: SparkSession, base: str) -> DataFrame:
    """One-row report: missing, off-grid, unknown movie and user, repeated rows."""
    return q.reference_check(read_table(spark, base, "ratings"),
                             read_table(spark, base, "movies"),
                             read_table(spark, base, "users"))


def ratings_sample(spark: SparkSession, base: str) -> DataFrame:
    """A seeded 10% Bernoulli sample of the ratings rows."""
    return q.sample_file_rows(read_table(spark, base, "ratings"), SAMPLE_FRACTION, SAMPLE_SEED)
