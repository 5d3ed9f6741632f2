"""A movie holding a third of all ratings: row-level joins are split, reports stay whole,
and results do not depend on the number of shuffle partitions."""

import os

import pytest
from pyspark.sql import functions as F

from reelscope.plans import genres, titles

ROWS = 120_000


@pytest.fixture(scope="module")
def skewed_base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("skewed"))
    movies = spark.range(1, 201).select(
        F.col("id").alias("movieId"),
        F.concat(F.lit("Movie "), (F.col("id") % 50).cast("string"), F.lit(" (1999)")).alias("title"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.lit("Drama|Comedy")).alias("genres"))
    ratings = spark.range(ROWS).select(
        (F.col("id") % 5).alias("userId"),
        # Every third rating goes to movie 1; the rest spread over 200 ids,
        # some of them unknown to the catalog (ids above 200).
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 230 + 1).cast("long").alias("movieId"),
        ((F.col("id") % 10 + 1) / 2.0).alias("rating"),
        (F.lit(946684800) + F.col("id") * 60).alias("timestamp"))
    movies.write.parquet(os.path.join(base, "movies.parquet"))
    ratings.write.parquet(os.path.join(base, "ratings.parquet"))
    return base


def _with_conf(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    return old


def _restore(spark, old):
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_join_is_split_and_complete(spark, skewed_base):
    old = _with_conf(spark, {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.shuffle.partitions": "16",
    })
    try:
        df = titles.movie_rating_rows(spark, skewed_base)
        count = len(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        _restore(spark, old)
    known = spark.read.parquet(os.path.join(skewed_base, "ratings.parquet")).where(F.col("movieId") <= 200).count()
    assert count == known
    assert "skew=true" in plan


def test_reports_do_not_depend_on_partitioning(spark, skewed_base):
    results = []
    for partitions in ("1", "7", "32"):
        old = _with_conf(spark, {"spark.sql.shuffle.partitions": partitions,
                                 "spark.sql.adaptive.coalescePartitions.enabled": "false"})
        try:
            results.append((
                sorted(tuple(r) for r in titles.title_rating_stats(spark, skewed_base).collect()),
                sorted(tuple(r) for r in genres.genre_rating_stats(spark, skewed_base).collect()),
                [tuple(r) for r in titles.release_lag_histogram(spark, skewed_base).collect()],
            ))
        finally:
            _restore(spark, old)
    assert results[0] == results[1] == results[2]
    by_title = {r[0]: r for r in results[0][0]}
    hot_title_rows = spark.read.parquet(os.path.join(skewed_base, "ratings.parquet")) \
        .where(F.col("movieId").isin(1, 51, 101, 151)).count()
    assert by_title["Movie 1"][4] == hot_title_rows
