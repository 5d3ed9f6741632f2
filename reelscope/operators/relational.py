"""Generic relational operators: projection, casts, filters, joins, ordering.

Small, parameterized wrappers over DataFrame calls that the reports are
composed from.  Joins are plain equi-joins: Spark broadcasts a side only when
its measured size is below ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise uses a shuffle join whose skewed partitions adaptive execution
splits; no dimension is broadcast by hint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.catalog import explode_genres

ROWS_IN_PARTITION = 3_000_000


# --- projection and types -------------------------------------------------

def project(df: DataFrame, derive: Mapping[str, Column] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Add or replace columns, drop columns, then rename columns, in one projection."""
    out = df.withColumns(dict(derive or {})) if derive else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; malformed values become NULL instead of failing."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


# --- filters on grouped statistics -----------------------------------------

def filter_by_count(stats: DataFrame, min_count: int = 0, col: str = "rating_cnt") -> DataFrame:
    """Groups with at least ``min_count`` ratings (every group at the default)."""
    return stats.where(F.col(col) >= min_count)


def filter_by_average(stats: DataFrame, min_avg: float = 4.5, col: str = "avg_rating") -> DataFrame:
    """Groups whose mean is at least ``min_avg``; a NULL mean fails."""
    return stats.where(F.col(col) >= min_avg)


def filter_popular(stats: DataFrame, min_avg: float = 3.5, count_above: int = 20) -> DataFrame:
    """Groups with mean >= ``min_avg`` and strictly more than ``count_above`` ratings."""
    return stats.where((F.col("avg_rating") >= min_avg) & (F.col("rating_cnt") > count_above))


def filter_lag(df: DataFrame, col: str = "release_to_rating_year", exclude: Sequence[int] = (-1,),
               minimum: int | None = None) -> DataFrame:
    """Drop NULL lags and the ``exclude`` values; with ``minimum`` keep only lags >= it."""
    cond = F.col(col).isNotNull()
    if exclude:
        cond = cond & ~F.col(col).isin(*exclude)
    if minimum is not None:
        cond = cond & (F.col(col) >= minimum)
    return df.where(cond)


def above_global_average(stats: DataFrame, ratings: DataFrame, col: str = "avg_rating",
                         value: str = "rating") -> DataFrame:
    """Groups whose mean is strictly above the mean of every non-NULL raw value.

    The global mean is a scalar subquery: one aggregate over ``ratings``,
    evaluated once and compared per group.
    """
    return stats.where(F.col(col) > ratings.agg(F.avg(value)).scalar())


# --- joins -----------------------------------------------------------------

def join_item_ratings(items: DataFrame, ratings: DataFrame, on: str = "movieId") -> DataFrame:
    """Inner equi-join of catalog rows and ratings; the key appears once."""
    return items.join(ratings, on, "inner")


def join_label_ratings(items: DataFrame, ratings: DataFrame, on: str = "movieId",
                       labels: str = "genres") -> DataFrame:
    """Ratings joined to their item, one row per rating and label token."""
    return explode_genres(ratings.join(items.select(on, labels), on, "inner"), labels, "genre").drop(labels)


def label_ratings_by_user(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """``userId, rating, genre``: joined ratings by label token, with all rows of a user in one partition.

    Grouping them by user and anything else needs no further shuffle.  More
    ratings give more partitions of the same size, so a task's groups stay few.
    """
    partitions = max(8, -(-ratings.count() // ROWS_IN_PARTITION))
    joined = ratings.select("userId", "movieId", "rating").join(items.select("movieId", "genres"), "movieId")
    return explode_genres(joined.select("userId", "rating", "genres").repartition(partitions, "userId")).drop("genres")


def join_user_ratings(users: DataFrame, ratings: DataFrame, on: str = "userId") -> DataFrame:
    """Inner equi-join of accounts and ratings; the key appears once."""
    return users.join(ratings, on, "inner")


def join_user_tags(users: DataFrame, tags: DataFrame, on: str = "userId") -> DataFrame:
    """``email, tag`` for every tag of a known account, repeats kept."""
    return users.join(tags, on, "inner").select("email", "tag")


# --- ordering ----------------------------------------------------------------

def sort_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Global sort on the given keys (Column objects carry their own direction)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, by: str, k: int = 3, tie_break: Sequence[str] = (),
          descending: bool = True) -> DataFrame:
    """The ``k`` rows with the greatest (or least) ``by``; NULLs rank last; ties by ``tie_break``."""
    order = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return df.orderBy(order, *[F.col(c).asc_nulls_first() for c in tie_break]).limit(k)


def first_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


# --- features ---------------------------------------------------------------

def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an MLlib vector column (rows with NULLs must be dropped first)."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)
