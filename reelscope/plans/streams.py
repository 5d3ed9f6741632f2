"""Streaming jobs over the ratings table, run until they have caught up.

Each job streams ``ratings`` from the table folder into its own output
folder under the shared folder (keyed by the input path), then returns the
result table.  Running a job again resumes from its checkpoint: with no new
input it processes nothing and returns the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.session import job_dir
from reelscope.sources.tables import read_table, table_path
from reelscope.streaming import ratings as rs


def _source_and_dir(spark: SparkSession, base: str, job: str, out_dir: str | None) -> tuple[str, str]:
    source = table_path(base, "ratings")
    return source, out_dir or job_dir(spark, job, source)


def ratings_stream_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Land the ratings stream in a table exactly once; return the landed rows."""
    source, out_dir = _source_and_dir(spark, base, "ratings_stream_ingest", out_dir)
    rs.start_ingest(rs.read_ratings_stream(spark, source), out_dir)
    return rs.read_landed(spark, out_dir)


def ratings_stream_dedup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Land the ratings stream with exact repeats removed; return the landed rows."""
    source, out_dir = _source_and_dir(spark, base, "ratings_stream_dedup", out_dir)
    rs.start_dedup(rs.read_ratings_stream(spark, source), out_dir)
    return rs.read_landed(spark, out_dir)


def streaming_monthly_rating_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Monthly rating counts kept current while ratings stream in."""
    source, out_dir = _source_and_dir(spark, base, "streaming_monthly_rating_counts", out_dir)
    rs.start_monthly_counts(rs.read_ratings_stream(spark, source), out_dir)
    return rs.read_result(spark, out_dir, "year INT, month INT, count BIGINT").orderBy("year", "month")


def streaming_title_rating_stats(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per-title rating statistics kept current while ratings stream in."""
    source, out_dir = _source_and_dir(spark, base, "streaming_title_rating_stats", out_dir)
    rs.start_title_stats(rs.read_ratings_stream(spark, source), read_table(spark, base, "movies"), out_dir)
    schema = "title STRING, min_rating DOUBLE, avg_rating DOUBLE, max_rating DOUBLE, rating_cnt BIGINT"
    return rs.read_result(spark, out_dir, schema)


def streaming_genre_monthly_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Joined ratings per genre and month kept current while ratings stream in."""
    source, out_dir = _source_and_dir(spark, base, "streaming_genre_monthly_counts", out_dir)
    rs.start_genre_monthly_counts(rs.read_ratings_stream(spark, source), read_table(spark, base, "movies"), out_dir)
    return rs.read_result(spark, out_dir, "genre STRING, year INT, month INT, count BIGINT")
