"""Grouped rating statistics, computed below the joins.

Ratings are the fact table and hold the hot keys (one movie can draw a large
share of all rows).  Each statistic is therefore first reduced per join key
(``min``, ``max``, ``sum``, ``count``) -- Spark combines these map-side, so a
hot key leaves every map task as one row -- then joined to the small
per-key table of the dimension and combined per reporting group.  Means are
``sum(sum) / sum(count)`` over the ratings themselves, never a mean of means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.catalog import explode_genres

STAT_COLUMNS = ["min_rating", "avg_rating", "max_rating", "rating_cnt"]


def nth_smallest(rows: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """``key, first, nth``: the smallest and the ``n``-th smallest ``value`` of each key; ties take a place each.

    ``nth`` is NULL for keys with fewer rows.  Spark cuts each key to ``n`` rows
    in every task before the shuffle, so a key with very many rows is never
    sorted in one place.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(value))
    return (rows.select(key, value, place.alias("place")).where(F.col("place") <= n)
            .groupBy(key).agg(F.min(value).alias("first"), F.max(F.when(F.col("place") == n, F.col(value))).alias("nth")))


def rating_partials(ratings: DataFrame, keys: list[str], value: str = "rating") -> DataFrame:
    """Per-key partial statistics: ``_min, _max, _sum, _cnt`` of non-NULL values."""
    return ratings.groupBy(*keys).agg(
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_cnt"),
    )


def combine_partials(partials: DataFrame, by: list[str], with_extremes: bool = True) -> DataFrame:
    """Combine partials per group into ``min/avg/max_rating`` and ``rating_cnt``."""
    aggs: list[Column] = []
    if with_extremes:
        aggs.append(F.min("_min").alias("min_rating"))
    aggs.append(F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias("avg_rating"))
    if with_extremes:
        aggs.append(F.max("_max").alias("max_rating"))
    aggs.append(F.sum("_cnt").cast("long").alias("rating_cnt"))
    return partials.groupBy(*by).agg(*aggs)


def item_rating_stats(items: DataFrame, ratings: DataFrame, by: str = "title",
                      key: str = "movieId") -> DataFrame:
    """Rating statistics per item attribute ``by``, most rated first.

    ``items`` holds ``key`` and ``by``; items sharing a value of ``by`` merge.
    """
    per_item = rating_partials(ratings, [key])
    joined = per_item.join(items.select(key, by), key, "inner")
    stats = combine_partials(joined, [by])
    return stats.select(by, *STAT_COLUMNS)


def label_rating_stats(items: DataFrame, ratings: DataFrame, labels_col: str = "genres",
                       key: str = "movieId") -> DataFrame:
    """Rating statistics per genre label; a rating counts once per label token."""
    per_item = rating_partials(ratings, [key])
    joined = per_item.join(items.select(key, labels_col), key, "inner")
    exploded = explode_genres(joined, labels_col, "genre")
    return combine_partials(exploded, ["genre"]).select("genre", *STAT_COLUMNS)


def user_rating_stats(users: DataFrame, ratings: DataFrame, by: str = "email",
                      key: str = "userId") -> DataFrame:
    """Mean rating and number of ratings per user attribute ``by``."""
    per_user = rating_partials(ratings, [key])
    joined = per_user.join(users.select(key, by), key, "inner")
    return combine_partials(joined, [by], with_extremes=False)


def global_average(ratings: DataFrame, value: str = "rating") -> DataFrame:
    """One row: the mean of all non-NULL values."""
    return ratings.agg(F.avg(value).alias("avg_rating"))


def global_average_value(ratings: DataFrame, value: str = "rating") -> Column:
    """The global mean as a scalar subquery, evaluated once per query."""
    return ratings.agg(F.avg(value)).scalar()


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value (NULL is one value), ascending by value."""
    return df.groupBy(col).count().orderBy(F.col(col).asc_nulls_first())


def count_distinct_by(df: DataFrame, by: list[str], distinct_col: str,
                      out: str = "distinct_cnt") -> DataFrame:
    """Exact distinct count per group in two shuffles keyed by (group, value).

    The first aggregate is keyed by the group and the counted value together,
    so a hot group is spread over many tasks; the second only counts rows.
    """
    return (df.select(*by, distinct_col).distinct()
            .groupBy(*by).agg(F.count(distinct_col).alias(out)))


def column_extent(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Minimum and maximum of each column, optionally per group."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c.lower()}_min"), F.max(c).alias(f"{c.lower()}_max")]
    return df.groupBy(*(by or [])).agg(*aggs)


def concat_sorted_by_key(df: DataFrame, key: str, value: str, out: str, sep: str = " ") -> DataFrame:
    """All non-NULL values of each key, sorted by code point, joined by ``sep``.

    Repeats are first counted per (key, value) -- map-side -- so a busy key
    carries each distinct value once with its count; the joined string is
    expanded from the sorted (value, count) pairs.  A key with only NULL values
    gives ''.  The final string of one key is built in one task.
    """
    counted = (df.groupBy(key, value).agg(F.count(value).alias("_n"))
               .groupBy(key)
               .agg(F.array_sort(F.collect_list(
                   F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
               )).alias("_pairs")))
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return counted.select(key, F.concat_ws(sep, expanded).alias(out))
