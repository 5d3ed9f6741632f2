"""Projection, casts, filter thresholds, lag filters, joins and ordering on hand-written rows."""

from pyspark.sql import functions as F

from reelscope.operators import relational as rel

STATS = "title string, min_rating double, avg_rating double, max_rating double, rating_cnt long"


def test_threshold_filters(spark):
    stats = spark.createDataFrame(
        [("a", 1.0, 4.5, 5.0, 3), ("b", 1.0, 4.49, 5.0, 30), ("c", 1.0, 3.5, 5.0, 21),
         ("d", 1.0, 3.5, 5.0, 20), ("e", None, None, None, 0), ("f", 5.0, 5.0, 5.0, 1)], STATS)
    assert sorted(r.title for r in rel.filter_by_average(stats).collect()) == ["a", "f"]
    popular = sorted(r.title for r in rel.filter_popular(stats).collect())
    assert popular == ["b", "c"]
    assert rel.filter_by_count(stats).count() == 6


def test_lag_filters(spark):
    df = spark.createDataFrame([(-2,), (-1,), (0,), (5,), (None,)], "release_to_rating_year int")
    kept = sorted(r[0] for r in rel.filter_lag(df).collect())
    assert kept == [-2, 0, 5]
    assert sorted(r[0] for r in rel.filter_lag(df, exclude=(), minimum=0).collect()) == [0, 5]


def test_above_global_average_counts_orphans(spark):
    stats = spark.createDataFrame([("g1", 1.0, 3.0, 5.0, 2), ("g2", 1.0, 3.01, 5.0, 2)],
                                  "genre string, min_rating double, avg_rating double, max_rating double, rating_cnt long")
    ratings = spark.createDataFrame([(1.0,), (5.0,), (3.0,), (None,)], "rating double")
    assert [r.genre for r in rel.above_global_average(stats, ratings).collect()] == ["g2"]


def test_project_and_casts(spark):
    df = spark.createDataFrame([("1999", "x", 1), ("", "y", 2), ("19a9", "z", 3)], "year string, name string, n int")
    out = rel.cast_columns(rel.project(df, derive={"m": F.col("n") * 2}, drop=["name"], rename={"m": "double_n"}),
                           {"year": "int", "n": "double"})
    assert out.columns == ["year", "n", "double_n"]
    assert [tuple(r) for r in out.orderBy("double_n").collect()] == [(1999, 1.0, 2), (None, 2.0, 4), (None, 3.0, 6)]


def test_top_k_and_first_rows(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None), ("d", 1.0)], "genre string, avg_rating double")
    assert [r.genre for r in rel.top_k(df, "avg_rating", 3, tie_break=("genre",)).collect()] == ["a", "b", "d"]
    assert [r.genre for r in rel.first_rows(df, 2, order_by=("genre",)).collect()] == ["a", "b"]


def test_joins_keep_repeats_and_drop_orphans(spark):
    users = spark.createDataFrame([(1, "e1"), (2, None)], "userId long, email string")
    tags = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "orphan")], "userId long, tag string")
    pairs = sorted((tuple(r) for r in rel.join_user_tags(users, tags).collect()), key=str)
    assert pairs == sorted([("e1", "x"), ("e1", "x"), (None, None)], key=str)
    items = spark.createDataFrame([(1, "A|A|"), (2, None)], "movieId long, genres string")
    ratings = spark.createDataFrame([(9, 1, 4.0, 0), (9, 2, 3.0, 0), (9, 3, 2.0, 0)],
                                    "userId long, movieId long, rating double, timestamp long")
    rows = sorted(r.genre for r in rel.join_label_ratings(items, ratings).collect())
    assert rows == ["", "A", "A"]


def test_concat_sorted_by_key(spark):
    from reelscope.operators.aggregates import concat_sorted_by_key

    df = spark.createDataFrame([("u1", "b"), ("u1", "a"), ("u1", "b"), ("u2", None), ("u3", ""), ("u3", "Z"),
                                ("u3", "a"), (None, "x")], "email string, tag string")
    got = {r.email: r.tags for r in concat_sorted_by_key(df, "email", "tag", "tags").collect()}
    assert got == {"u1": "a b b", "u2": "", "u3": " Z a", None: "x"}


def test_more_ratings_give_more_partitions_by_user(spark, monkeypatch):
    items = spark.createDataFrame([(0, "Drama|War"), (1, None), (2, "War")], "movieId long, genres string")
    ratings = spark.range(2000).select((F.col("id") % 100).alias("userId"), (F.col("id") % 4).alias("movieId"), F.lit(3.0).alias("rating"))
    monkeypatch.setattr(rel, "ROWS_IN_PARTITION", 100)
    rated = rel.label_ratings_by_user(items, ratings)
    placed = rated.withColumn("part", F.spark_partition_id()).groupBy("userId").agg(F.countDistinct("part").alias("parts"), F.count("*").alias("n"))
    assert rated.rdd.getNumPartitions() == 20 and {(r.parts, r.n) for r in placed.collect()} == {(1, 40), (1, 20)}
    plan = rated.groupBy("userId", "genre").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
