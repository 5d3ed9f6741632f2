"""Reports on tags, whatever their spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.folding import folded
from reelscope.operators import quality
from reelscope.operators import timeline as tl
from reelscope.sources.tables import read_table


def tag_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Uses of each tag per UTC calendar month; spellings that differ in case, spaces or Unicode form count together."""
    tags = tl.with_year_month(read_table(spark, base, "tags").select("tag", "timestamp").where("tag is not null"))
    spelled = tags.groupBy("tag", "year", "month").count()
    return spelled.withColumn("tag", folded(F.col("tag"))).groupBy("tag", "year", "month").agg(F.sum("count").alias("count"))


def movie_tag_relevance(spark: SparkSession, base: str) -> DataFrame:
    """Weigh each tag of a movie by the users who gave it and by how few other movies have it.

    ``score`` is ``users * ln(M / movies)`` with ``M`` tagged movies in all, so
    a tag of every movie scores 0.
    """
    tags = read_table(spark, base, "tags").select("movieId", "userId", "tag").where("tag is not null")
    given = tags.distinct().withColumn("tag", folded(F.col("tag"))).distinct()
    per_movie = given.groupBy("movieId", "tag").agg(F.count("*").alias("users"))
    per_tag = per_movie.groupBy("tag").agg(F.count("*").alias("movies"))
    total = tags.select("movieId").distinct().agg(F.count("*")).scalar()
    return per_movie.join(per_tag, "tag").select(
        "movieId", "tag", "users", "movies", (F.col("users") * F.ln(total / F.col("movies"))).alias("score"))


def tag_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """How users rate the movies that they give a tag, beside those movies' usual ratings.

    Counts each user, movie and tag once, with the user's rating in force.
    A low ``avg_rating`` under a high ``movie_avg`` marks a damning tag.
    """
    in_force = quality.latest_per_pair(read_table(spark, base, "ratings")).where("rating is not null").drop("timestamp")
    given = read_table(spark, base, "tags").select("userId", "movieId", "tag").where("tag is not null").distinct()
    uses = given.withColumn("tag", folded(F.col("tag"))).distinct().join(in_force, ["userId", "movieId"])
    # One row per tag and movie meets the movie's mean, however many users gave the tag.
    per_movie = uses.groupBy("tag", "movieId").agg(F.count("*").alias("uses"), F.sum("rating").alias("total"))
    usual = in_force.groupBy("movieId").agg(F.avg("rating").alias("usual"))
    return per_movie.join(usual, "movieId").groupBy("tag").agg(
        F.sum("uses").alias("uses"), (F.sum("total") / F.sum("uses")).alias("avg_rating"),
        (F.sum(F.col("uses") * F.col("usual")) / F.sum("uses")).alias("movie_avg"))
