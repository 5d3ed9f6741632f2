"""Calendar-month series and release-to-rating lags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions import dates, titles


def epoch_parts(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Add ``datetime`` text and ``year``, ``month``, ``day`` of the UTC time."""
    e = F.col(col)
    return df.withColumns({
        "datetime": dates.utc_datetime_text(e),
        "year": dates.utc_year(e),
        "month": dates.utc_month(e),
        "day": dates.utc_day(e),
    })


def with_year_month(df: DataFrame, col: str = "timestamp") -> DataFrame:
    e = F.col(col)
    return df.withColumns({"year": dates.utc_year(e), "month": dates.utc_month(e)})


def monthly_counts(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """``year, month, count, label, t`` per calendar month with rows, in date order."""
    counted = with_year_month(df.select(col), col).groupBy("year", "month").count()
    return (counted.withColumns({
        "label": dates.month_label(F.col("year"), F.col("month")),
        "t": dates.fractional_year(F.col("year"), F.col("month")),
    }).orderBy("year", "month"))


def release_years(movies: DataFrame) -> DataFrame:
    """``movieId, release_year``: the strict title year as INT (NULL when absent)."""
    return movies.select("movieId", titles.year_as_int(titles.strict_year(F.col("title"))).alias("release_year"))


def lag_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``release_to_rating_year, count`` over joined ratings, NULL lags included.

    Ratings are counted per (movie, rating year) before the join, so the join
    sees one row per movie and year instead of one per rating.
    """
    per_year = (ratings.select("movieId", dates.utc_year(F.col("timestamp")).alias("rating_year"))
                .groupBy("movieId", "rating_year").count())
    joined = per_year.join(release_years(movies), "movieId", "inner")
    lag = (F.col("rating_year") - F.col("release_year")).alias("release_to_rating_year")
    return joined.groupBy(lag).agg(F.sum("count").cast("long").alias("count"))


def release_lag_rows(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every joined rating with ``release_year``, ``rating_year`` and their difference."""
    joined = ratings.join(release_years(movies), "movieId", "inner")
    rating_year = dates.utc_year(F.col("timestamp"))
    return joined.select(
        "userId", "movieId", "rating", "timestamp", "release_year",
        rating_year.alias("rating_year"),
        (rating_year - F.col("release_year")).alias("release_to_rating_year"),
    )


def monthly_chart(counts: DataFrame, name: str, places: int) -> DataFrame:
    """``year, month, rank, <name>, rating_cnt, previous_rank``: the first ``places`` names of every month.

    ``counts`` has one row per ``name``, ``year`` and ``month`` with its
    ``rating_cnt``.  More ratings come first, then smaller names, NULL before
    all others.  ``previous_rank`` is the place in the calendar month before,
    whatever it is, or NULL without one.

    No month is ranked as a whole.  Every task keeps only its best names of a
    month, and an earlier place is one more than the number of names ahead,
    which is counted against the few names of the chart.
    """
    counts = counts.select((F.col("year") * 12 + F.col("month") - 1).alias("at"), F.col(name).alias("name"), "rating_cnt")
    place = F.row_number().over(Window.partitionBy("at").orderBy(F.desc("rating_cnt"), F.asc_nulls_first("name")))
    chart = counts.withColumn("rank", place).where(F.col("rank") <= places)
    before = counts.select((F.col("at") + 1).alias("at"), F.col("name").alias("other"), F.col("rating_cnt").alias("other_cnt"))

    def ahead(count: Column, name: Column) -> Column:
        first = (F.col("other") < name) | (F.col("other").isNull() & name.isNotNull())
        return (F.col("other_cnt") > count) | ((F.col("other_cnt") == count) & first)

    known = (chart.join(before, (chart["at"] == before["at"]) & F.col("name").eqNullSafe(F.col("other")))
             .select(chart["at"], "rank", F.col("name").alias("known"), F.col("other_cnt").alias("known_cnt")))
    earlier = (before.join(known, "at").groupBy("at", "rank")
               .agg((F.count_if(ahead(F.col("known_cnt"), F.col("known"))) + 1).cast("int").alias("previous_rank")))
    return chart.join(earlier, ["at", "rank"], "left").select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.pmod("at", F.lit(12)) + 1).cast("int").alias("month"), "rank",
        F.col("name").alias(name), "rating_cnt", "previous_rank")
