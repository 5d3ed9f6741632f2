"""Per-genre rating reports.

A rating counts once under each genre token of its movie.  Ratings are
reduced per movie (or per movie and month) before the join with the catalog,
then expanded to genres and combined.  Reports per user join first, since a
user hardly rates a movie twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import aggregates as agg
from reelscope.operators import catalog as cat
from reelscope.operators import relational as rel
from reelscope.operators import timeline as tl
from reelscope.sources.tables import read_table

TOP_K = 3


def _genre_stats(spark: SparkSession, base: str) -> DataFrame:
    movies = read_table(spark, base, "movies")
    ratings = read_table(spark, base, "ratings")
    return agg.label_rating_stats(movies, ratings)


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Min, mean, max and count of ratings per genre, most rated first."""
    return _genre_stats(spark, base).orderBy(F.col("rating_cnt").desc(), F.col("genre").asc())


def top_genres_by_avg(spark: SparkSession, base: str) -> DataFrame:
    """The three genres with the highest mean rating (NULL means last)."""
    return rel.top_k(_genre_stats(spark, base), "avg_rating", TOP_K, tie_break=("genre",))


def top_genres_by_count(spark: SparkSession, base: str) -> DataFrame:
    """The three genres with the most ratings."""
    return rel.top_k(_genre_stats(spark, base), "rating_cnt", TOP_K, tie_break=("genre",))


def global_average_rating(spark: SparkSession, base: str) -> DataFrame:
    """The mean of every non-NULL rating in the raw ratings table."""
    return agg.global_average(read_table(spark, base, "ratings"))


def genres_above_global_average(spark: SparkSession, base: str) -> DataFrame:
    """Genres whose mean rating is strictly above the mean of all raw ratings.

    The global mean is a scalar subquery, computed once and compared per row.
    """
    ratings = read_table(spark, base, "ratings")
    stats = _genre_stats(spark, base)
    above = rel.above_global_average(stats, ratings)
    return above.orderBy(F.col("rating_cnt").desc(), F.col("genre").asc())


def genre_rating_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each joined rating once per genre token of its movie."""
    movies = read_table(spark, base, "movies")
    ratings = read_table(spark, base, "ratings")
    return rel.join_label_ratings(movies, ratings).select("userId", "movieId", "rating", "timestamp", "genre")


def genre_monthly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Joined ratings per genre and UTC calendar month."""
    movies = read_table(spark, base, "movies").select("movieId", "genres")
    ratings = read_table(spark, base, "ratings")
    per_month = tl.with_year_month(ratings.select("movieId", "timestamp")).groupBy("movieId", "year", "month").count()
    joined = per_month.join(movies, "movieId", "inner")
    counted = cat.explode_genres(joined).groupBy("genre", "year", "month").agg(
        F.sum("count").cast("long").alias("count"))
    return counted.orderBy("genre", "year", "month")


def user_genre_stats(spark: SparkSession, base: str) -> DataFrame:
    """Each user's mean rating and number of ratings per genre."""
    rated = rel.label_ratings_by_user(read_table(spark, base, "movies"), read_table(spark, base, "ratings"))
    single = rated.select("userId", "genre", F.col("rating").alias("_sum"), F.col("rating").isNotNull().cast("long").alias("_cnt"))
    return agg.combine_partials(single, ["userId", "genre"], with_extremes=False)


def rating_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each rating value (NULL included) occurs, ascending by value."""
    return agg.value_counts(read_table(spark, base, "ratings").select("rating"), "rating")


def genre_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Each genre's share of the month's joined ratings.

    ``count`` is the genre's joined ratings in the month (as in
    genre_monthly_counts), ``month_ratings`` the month's joined ratings, each
    rating once whatever its number of genres, and ``share`` their ratio.
    Both come from one per-(movie, month) count taken before the join.
    """
    movies = read_table(spark, base, "movies").select("movieId", "genres")
    ratings = read_table(spark, base, "ratings")
    per_month = tl.with_year_month(ratings.select("movieId", "timestamp")).groupBy("movieId", "year", "month").count()
    joined = per_month.join(movies, "movieId", "inner")
    totals = joined.groupBy("year", "month").agg(F.sum("count").cast("long").alias("month_ratings"))
    counted = cat.explode_genres(joined).groupBy("genre", "year", "month").agg(
        F.sum("count").cast("long").alias("count"))
    shares = counted.join(totals, ["year", "month"], "inner")
    return (shares.select("genre", "year", "month", "count", "month_ratings",
                          (F.col("count") / F.col("month_ratings")).alias("share"))
            .orderBy("genre", "year", "month"))
