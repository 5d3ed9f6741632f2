"""Per-title rating reports, release lags and their histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import quality
from reelscope.operators import aggregates as agg
from reelscope.operators import catalog as cat
from reelscope.operators import histogram as hist
from reelscope.operators import relational as rel
from reelscope.operators import timeline as tl
from reelscope.session import job_dir
from reelscope.sources.tables import read_table
from reelscope.sources.versioned import append_version

# Thresholds of the title reports.
TOP_RATED_MIN_AVG = 4.5
POPULAR_MIN_AVG = 3.5
POPULAR_COUNT_ABOVE = 20
HISTOGRAM_BINS = 50
HUNDREDTH = 100
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
CHART_PLACES = 10


def _title_stats(spark: SparkSession, base: str) -> DataFrame:
    movies = read_table(spark, base, "movies")
    ratings = read_table(spark, base, "ratings")
    return agg.item_rating_stats(cat.clean_titles(movies), ratings, by="title")


def _most_rated_first(df: DataFrame, key: str) -> DataFrame:
    return rel.sort_rows(df, F.col("rating_cnt").desc(), F.col(key).asc_nulls_first())


def title_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Min, mean, max and count of ratings per cleaned title, most rated first.

    Movies sharing a cleaned title merge; ratings of unknown movies drop out.
    """
    return _most_rated_first(_title_stats(spark, base), "title")


def movie_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """The same statistics per movie id, so remakes sharing a title stay apart."""
    movies = read_table(spark, base, "movies")
    ratings = read_table(spark, base, "ratings")
    per_movie = agg.rating_partials(ratings, ["movieId"])
    joined = per_movie.join(cat.clean_titles(movies).select("movieId", "title"), "movieId", "inner")
    stats = joined.select(
        "movieId", "title",
        F.col("_min").alias("min_rating"),
        F.try_divide(F.col("_sum"), F.col("_cnt")).alias("avg_rating"),
        F.col("_max").alias("max_rating"),
        F.col("_cnt").cast("long").alias("rating_cnt"))
    return _most_rated_first(stats, "movieId")


def movie_first_rating_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from each movie's first rating to its hundredth, exact repeats aside."""
    reached = agg.nth_smallest(read_table(spark, base, "ratings").where("rating is not null").distinct(), "movieId", "timestamp", HUNDREDTH)
    return reached.select("movieId", F.col("first").alias("first_at"), F.col("nth").alias("hundredth_at"),
                          ((F.col("nth") - F.col("first")) / 86400).alias("days"))


def ratings_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole ratings job: set bad ratings aside, keep each user's rating in force and report per title.

    The tables may be Parquet or CSV files.  Under ``out_dir`` (default: a new
    folder below the shared one), ``checked`` holds the valid ratings and the
    rejected ones with their reason, and ``report`` the report.
    """
    out_dir = out_dir or job_dir(spark, "ratings_report")
    movies, ratings = read_table(spark, base, "movies"), read_table(spark, base, "ratings")
    valid, _ = quality.split_valid(quality.validate_ratings(ratings, movies, read_table(spark, base, "users")), f"{out_dir}/checked")
    stats = agg.item_rating_stats(cat.clean_titles(movies), quality.latest_per_pair(valid), by="title")
    return _most_rated_first(append_version(spark, stats, f"{out_dir}/report"), "title")


def top_rated_titles(spark: SparkSession, base: str) -> DataFrame:
    """Titles with a mean rating of at least 4.5, no count bound."""
    stats = rel.filter_by_average(_title_stats(spark, base), TOP_RATED_MIN_AVG)
    return _most_rated_first(stats, "title")


def popular_titles(spark: SparkSession, base: str) -> DataFrame:
    """Titles with a mean of at least 3.5 and strictly more than 20 ratings."""
    stats = rel.filter_popular(_title_stats(spark, base), POPULAR_MIN_AVG, POPULAR_COUNT_ABOVE)
    return _most_rated_first(stats, "title")


def histogram_avg_rating(spark: SparkSession, base: str) -> DataFrame:
    """50-bin histogram of the mean rating per cleaned title."""
    stats = rel.filter_by_count(_title_stats(spark, base), 0)
    return hist.histogram(stats, "avg_rating", HISTOGRAM_BINS)


def histogram_top_rated_counts(spark: SparkSession, base: str) -> DataFrame:
    """50-bin histogram of rating counts of titles with mean >= 4.5."""
    stats = rel.filter_by_average(_title_stats(spark, base), TOP_RATED_MIN_AVG)
    return hist.histogram(stats, "rating_cnt", HISTOGRAM_BINS)


def histogram_popular_counts(spark: SparkSession, base: str) -> DataFrame:
    """50-bin histogram of rating counts of titles with mean >= 3.5 and > 20 ratings."""
    stats = rel.filter_popular(_title_stats(spark, base), POPULAR_MIN_AVG, POPULAR_COUNT_ABOVE)
    return hist.histogram(stats, "rating_cnt", HISTOGRAM_BINS)


def movie_rating_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every rating of a known movie with the movie's cleaned title, year and genres."""
    movies = cat.clean_titles(read_table(spark, base, "movies"))
    ratings = read_table(spark, base, "ratings")
    return (rel.join_item_ratings(movies.select("movieId", "title", "year", "genres"), ratings)
            .select("movieId", "title", "year", "genres", "userId", "rating", "timestamp"))


def release_lag_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every rating of a known movie with its release year, rating year and lag."""
    return tl.release_lag_rows(read_table(spark, base, "movies"), read_table(spark, base, "ratings"))


def _lags(spark: SparkSession, base: str, fraction: float | None = None) -> DataFrame:
    ratings = read_table(spark, base, "ratings")
    if fraction is not None:
        # Each movie has one row, so sampling ratings before the join samples
        # joined rows with the same probability and independence.
        ratings = quality.sample_file_rows(ratings, fraction, SAMPLE_SEED)
    return tl.lag_counts(read_table(spark, base, "movies"), ratings)


def release_lag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per release-to-rating lag, without unknown lags and lag -1."""
    kept = rel.filter_lag(_lags(spark, base), exclude=(-1,))
    return kept.orderBy("release_to_rating_year")


def release_lag_weighted_histogram(spark: SparkSession, base: str) -> DataFrame:
    """50-bin histogram of the lags of release_lag_counts weighted by their counts."""
    kept = rel.filter_lag(_lags(spark, base), exclude=(-1,))
    return hist.weighted_histogram(kept, "release_to_rating_year", "count", HISTOGRAM_BINS)


def release_lag_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Exact 50-bin histogram of non-negative lags over every joined rating."""
    lags = rel.filter_lag(_lags(spark, base), exclude=(), minimum=0)
    return hist.weighted_histogram(lags, "release_to_rating_year", "count", HISTOGRAM_BINS)


def release_lag_sampled_histogram(spark: SparkSession, base: str) -> DataFrame:
    """50-bin histogram of non-negative lags over a seeded 10% Bernoulli sample."""
    lags = rel.filter_lag(_lags(spark, base, SAMPLE_FRACTION), exclude=(), minimum=0)
    return hist.weighted_histogram(lags, "release_to_rating_year", "count", HISTOGRAM_BINS)


def approx_title_rating_median(spark: SparkSession, base: str, k: int = 1000) -> DataFrame:
    """Approximate median rating per cleaned title, with the exact rating count.

    A KLL quantile sketch is built per movie (map-side), joined to the titles
    and merged per title, so the join sees one row per movie.  ``k`` = 1000
    keeps the rank error well under 1% of the group size.
    """
    movies = read_table(spark, base, "movies")
    ratings = read_table(spark, base, "ratings")
    per_movie = ratings.groupBy("movieId").agg(
        F.kll_sketch_agg_double("rating", k).alias("_sketch"),
        F.count("rating").alias("_cnt"))
    joined = per_movie.join(cat.clean_titles(movies).select("movieId", "title"), "movieId", "inner")
    merged = joined.groupBy("title").agg(
        F.kll_merge_agg_double("_sketch", k).alias("_sketch"),
        F.sum("_cnt").cast("long").alias("rating_cnt"))
    median = F.when(F.col("rating_cnt") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
    return merged.select("title", median.alias("median_rating"), "rating_cnt")


def title_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and rating count per cleaned title and UTC rating year.

    Shows how a title's reception moves over the years after release.
    Ratings are reduced per (movie, year) before the join with the catalog.
    """
    from reelscope.functions import dates
    movies = read_table(spark, base, "movies")
    ratings = read_table(spark, base, "ratings")
    with_year = ratings.withColumn("rating_year", dates.utc_year(F.col("timestamp")))
    partials = agg.rating_partials(with_year, ["movieId", "rating_year"])
    joined = partials.join(cat.clean_titles(movies).select("movieId", "title"), "movieId", "inner")
    trend = agg.combine_partials(joined, ["title", "rating_year"], with_extremes=False)
    return trend.orderBy(F.col("title").asc_nulls_first(), "rating_year")


def monthly_title_chart(spark: SparkSession, base: str) -> DataFrame:
    """The ten most rated titles of each month (UTC), each with its place in the month before."""
    ratings = tl.with_year_month(read_table(spark, base, "ratings").select("movieId", "rating", "timestamp").where("rating is not null"))
    per_movie = ratings.groupBy("movieId", "year", "month").count()
    titled = per_movie.join(cat.clean_titles(read_table(spark, base, "movies")).select("movieId", "title"), "movieId")
    counts = titled.groupBy("title", "year", "month").agg(F.sum("count").alias("rating_cnt"))
    return tl.monthly_chart(counts, "title", CHART_PLACES).orderBy("year", "month", "rank")
