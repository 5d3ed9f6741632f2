"""Jobs whose output is open-ended, checked by their purpose."""

import os

from pyspark.sql import functions as F

from reelscope.functions.labels import NO_GENRES_LABEL
from reelscope.plans import catalog, curves


def test_run_stamp_is_one_value_for_the_whole_run(spark, data_root):
    df = catalog.movies_run_stamp(spark, os.path.join(data_root, "sf0.001"))
    stamps = df.select("run_year", "run_month", "run_day", "run_hour").distinct().collect()
    assert len(stamps) == 1
    assert df.count() == spark.read.parquet(os.path.join(data_root, "sf0.001", "movies.parquet")).count()


def test_genre_flags_cover_the_vocabulary(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = catalog.movie_genre_flags(spark, base)
    labels = {r.genre for r in catalog.distinct_genres(spark, base).collect()} - {NO_GENRES_LABEL}
    flag_columns = [c for c in df.columns if c not in ("movieId", "title", "year")]
    assert len(flag_columns) == len(labels)
    assert all(t == "boolean" for c, t in df.dtypes if c in flag_columns)
    movies = spark.read.parquet(os.path.join(base, "movies.parquet"))
    assert df.count() == movies.count()
    nulls = df.where(F.col(flag_columns[0]).isNull()).count()
    assert nulls == movies.where(F.col("genres").isNull()).count()


def test_fit_report_has_every_part(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = curves.xy_fit_report(spark, base).collect()
    series = {r.series for r in spark.read.parquet(os.path.join(base, "xy_points.parquet")).select("series").distinct().collect()}
    assert {r.series for r in rows} == series
    for r in rows:
        assert len(r.sweep) == 5 and len(r.curve) == 100
        assert r.iterations is not None and len(r.loss_history) >= 1
        assert r.mse >= 0 and r.n > 0
        if r.a0 is None:
            assert r.rmse_vs_truth is None
