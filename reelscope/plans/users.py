"""Account and tag reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.operators import aggregates as agg
from reelscope.operators import catalog as cat
from reelscope.operators import relational as rel
from reelscope.operators import segments as seg
from reelscope.operators import timeline as tl
from reelscope.session import job_dir
from reelscope.sources.tables import read_table, sql_over_views
from reelscope.sources.versioned import append_version

FIRST_ROWS = 20
TOP_USERS = 20
SALTS = 32
TASTE_SEGMENTS = 8

# The tag job's SQL: each email's non-NULL tags, sorted by code point and
# joined by single spaces.  Tags are counted per (email, tag) first so a busy
# account carries each distinct tag once.
USER_TAG_STRINGS_SQL = """
WITH counted AS (
  SELECT email, tag, count(tag) AS n FROM ut GROUP BY email, tag
)
SELECT email,
       concat_ws(' ', flatten(transform(
         array_sort(collect_list(CASE WHEN tag IS NOT NULL THEN named_struct('v', tag, 'n', n) END)),
         p -> array_repeat(p.v, CAST(p.n AS INT))))) AS tags
FROM counted
GROUP BY email
"""


def users_first_rows(spark: SparkSession, base: str) -> DataFrame:
    """The user load job: the 20 accounts with the smallest userId, as stored."""
    users = read_table(spark, base, "users")
    return rel.first_rows(users, FIRST_ROWS, order_by=("userId",))


def _user_stats(spark: SparkSession, base: str) -> DataFrame:
    users = read_table(spark, base, "users")
    ratings = read_table(spark, base, "ratings")
    stats = agg.user_rating_stats(users, ratings, by="email")
    return stats.orderBy(F.col("rating_cnt").desc(), F.col("email").asc_nulls_first())


def user_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and rating count per account email, most active first."""
    return _user_stats(spark, base)


def top_users_by_rating_count(spark: SparkSession, base: str) -> DataFrame:
    """The 20 account emails with the most ratings."""
    return rel.first_rows(_user_stats(spark, base), TOP_USERS)


def user_rating_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every rating of a known account with the account's names and email."""
    users = read_table(spark, base, "users")
    ratings = read_table(spark, base, "ratings")
    return rel.join_user_ratings(users, ratings).select(
        "userId", "foreName", "surName", "email", "movieId", "rating", "timestamp")


def user_tag_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every tag of a known account paired with the account's email."""
    return rel.join_user_tags(read_table(spark, base, "users"), read_table(spark, base, "tags"))


def user_tag_strings(spark: SparkSession, base: str) -> DataFrame:
    """The tag job: each email's tags, sorted and space-joined, in SQL over the views ``users``, ``tags`` and ``ut``."""
    pairs = sql_over_views(spark, "SELECT email, tag FROM users JOIN tags ON users.userId = tags.userId",
                           users=read_table(spark, base, "users"), tags=read_table(spark, base, "tags"))
    return sql_over_views(spark, USER_TAG_STRINGS_SQL, ut=pairs)


def tag_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Uses per distinct non-NULL tag string, most frequent first."""
    tags = read_table(spark, base, "tags").select("tag").where(F.col("tag").isNotNull())
    return tags.groupBy("tag").count().orderBy(F.col("count").desc(), F.col("tag").asc())


def user_monthly_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per user and UTC calendar month."""
    ratings = read_table(spark, base, "ratings").select("userId", "timestamp")
    return tl.with_year_month(ratings).groupBy("userId", "year", "month").count()


def movie_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Non-NULL tags per movie and the number of distinct users who tagged it."""
    tags = read_table(spark, base, "tags").select("movieId", "userId", "tag")
    per_pair = tags.groupBy("movieId", "userId").agg(F.count("tag").alias("_n"))
    counted = per_pair.groupBy("movieId").agg(
        F.sum("_n").cast("long").alias("tag_cnt"),
        F.count("userId").alias("user_cnt"))
    return counted.orderBy(F.col("tag_cnt").desc(), F.col("movieId").asc())


def user_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of the users who first rated in a month rate again in each later month (UTC)."""
    ratings = tl.with_year_month(read_table(spark, base, "ratings").select("userId", "timestamp"))
    # A user has one row a month from here on, so the windows stay small.
    active = ratings.select("userId", (F.col("year") * 12 + F.col("month") - 1).alias("at")).distinct()
    first = F.min("at").over(Window.partitionBy("userId"))
    counts = active.withColumn("cohort", first).groupBy("cohort", (F.col("at") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .select(F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"), (F.pmod("cohort", F.lit(12)) + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int").alias("months_since"), "users", "cohort_size",
                    (F.col("users") / F.col("cohort_size")).alias("retention"))
            .orderBy("cohort_year", "cohort_month", "months_since"))


def user_rating_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Each user's mean rating against the mean rating of the movies they rated.

    ``movie_mean`` averages, over the user's non-NULL ratings, the rated
    movie's mean over all its non-NULL ratings; ``deviation`` is
    ``avg_rating - movie_mean``, negative for harsh raters and positive for
    generous ones.  Ratings are reduced per (user, movie) and per movie before
    the join, so a popular movie adds one row per distinct rater, not per rating.
    """
    ratings = read_table(spark, base, "ratings").select("userId", "movieId", "rating")
    per_movie = agg.rating_partials(ratings, ["movieId"]).select(
        "movieId", F.try_divide(F.col("_sum"), F.col("_cnt")).alias("_movie_mean"))
    per_pair = agg.rating_partials(ratings, ["userId", "movieId"])
    # A popular movie's raters are spread over SALTS tasks, and its mean is sent to each.
    spread = per_movie.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = per_pair.withColumn("_salt", F.pmod("userId", F.lit(SALTS)).cast("int")).join(spread, ["movieId", "_salt"])
    per_user = joined.groupBy("userId").agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_cnt").alias("_cnt"),
        F.sum(F.when(F.col("_cnt") > 0, F.col("_cnt") * F.col("_movie_mean"))).alias("_mm"))
    avg_rating = F.try_divide(F.col("_sum"), F.col("_cnt"))
    movie_mean = F.try_divide(F.col("_mm"), F.col("_cnt"))
    return per_user.select(
        "userId", avg_rating.alias("avg_rating"), movie_mean.alias("movie_mean"),
        (avg_rating - movie_mean).alias("deviation"), F.col("_cnt").cast("long").alias("rating_cnt"))


def user_taste_segments(spark: SparkSession, base: str, out_dir: str | None = None, k: int = TASTE_SEGMENTS) -> DataFrame:
    """Divide the users into ``k`` groups of similar taste by the shares of genres among what they rate.

    Users weigh as much as they rate.  ``distance`` tells how far a user is from
    the segment's center.  Under ``out_dir`` (default: a new folder below the
    shared one), ``segments`` holds each segment's size and its center as shares
    by genre.
    """
    out_dir = out_dir or job_dir(spark, "user_taste_segments")
    movies = read_table(spark, base, "movies").select("movieId", "genres")
    genres = cat.genre_vocabulary(movies)
    rated = rel.label_ratings_by_user(movies, read_table(spark, base, "ratings"))
    counts = rated.groupBy("userId", "genre").agg(F.count("*").alias("n"))
    profiles = append_version(spark, seg.shares(counts, "userId", "genre", genres), f"{out_dir}/profiles")
    divided = seg.divide(profiles, k)
    centers = seg.segment_centers(divided, len(genres))
    by_genre = F.map_from_arrays(F.array(*map(F.lit, genres)).cast("array<string>"), "center")
    append_version(spark, centers.select("segment", "members", "weight", by_genre.alias("center")), f"{out_dir}/segments")
    return seg.distances(divided, centers).select("userId", "segment", "distance")
