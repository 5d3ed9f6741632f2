"""Catalog jobs: title cleaning, genre lists and flags, run stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions import labels
from reelscope.operators import catalog as ops
from reelscope.sources.tables import read_table


def title_year_strict(spark: SparkSession, base: str) -> DataFrame:
    """Strict split of every title into name and year; both '' without '(YYYY)' at the end."""
    movies = read_table(spark, base, "movies")
    return ops.split_title_year(movies).select("movieId", "title", "year", "genres")


def clean_titles(spark: SparkSession, base: str) -> DataFrame:
    """Lenient title (falling back to the original) and strict year per movie."""
    movies = read_table(spark, base, "movies")
    return ops.clean_titles(movies).select("movieId", "title", "year")


def genre_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each movie's genres as an array of labels, empty tokens kept."""
    movies = read_table(spark, base, "movies")
    return ops.genre_lists(movies).select("movieId", "genre")


def movie_genre_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per movie and genre token."""
    movies = read_table(spark, base, "movies")
    return ops.explode_genres(movies).select("movieId", "genre")


def distinct_genres(spark: SparkSession, base: str) -> DataFrame:
    """The distinct genre labels of the catalog."""
    return ops.distinct_genres(read_table(spark, base, "movies")).orderBy("genre")


def movie_genre_flags(spark: SparkSession, base: str, vocabulary: list[str] | None = None) -> DataFrame:
    """The catalog load job: strict title/year split and one boolean column per genre.

    ``vocabulary`` names the labels that get a column; without it, the
    catalog's distinct labels are gathered first. '(no genres listed)' gets no column.
    """
    movies = read_table(spark, base, "movies")
    vocabulary = ops.genre_vocabulary(movies) if vocabulary is None else vocabulary
    split = ops.genre_lists(ops.split_title_year(movies))
    return ops.genre_flags(split.select("movieId", "title", "year", "genre"), vocabulary,
                           exclude=(labels.NO_GENRES_LABEL,))


def movies_run_stamp(spark: SparkSession, base: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Every catalog row with the UTC year, month, day and hour of the run."""
    movies = read_table(spark, base, "movies")
    return ops.stamp_run_time(movies, as_of).select(
        "movieId", "title", "genres", "run_year", "run_month", "run_day", "run_hour")
