"""Calendar-month reports over ratings and tags (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import aggregates as agg
from reelscope.operators import timeline as tl
from reelscope.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch.
APPROX_DISTINCT_RSD = 0.02


def rating_epoch_parts(spark: SparkSession, base: str) -> DataFrame:
    """Every rating with its UTC date-time text, year, month and day."""
    return tl.epoch_parts(read_table(spark, base, "ratings"))


def monthly_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """The ratings timeline job: ratings per month with label and axis value."""
    return tl.monthly_counts(read_table(spark, base, "ratings"))


def monthly_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """The tags timeline job: tags per month with label and axis value."""
    return tl.monthly_counts(read_table(spark, base, "tags"))


def monthly_average_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count of non-NULL ratings per month."""
    ratings = tl.with_year_month(read_table(spark, base, "ratings").select("rating", "timestamp"))
    return (ratings.groupBy("year", "month")
            .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_cnt"))
            .orderBy("year", "month"))


def monthly_distinct_raters(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users with a rating per month."""
    ratings = tl.with_year_month(read_table(spark, base, "ratings").select("userId", "timestamp"))
    return agg.count_distinct_by(ratings, ["year", "month"], "userId", "raters").orderBy("year", "month")


def approx_monthly_distinct_raters(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct raters per month from mergeable HyperLogLog++ sketches."""
    ratings = tl.with_year_month(read_table(spark, base, "ratings").select("userId", "timestamp"))
    return (ratings.groupBy("year", "month")
            .agg(F.approx_count_distinct("userId", APPROX_DISTINCT_RSD).alias("raters"))
            .orderBy("year", "month"))
