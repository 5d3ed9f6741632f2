"""Tag spellings, popularity fits, recommendations and first ratings against results worked out by hand or by brute force."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelscope.functions.folding import fold
from reelscope.operators.aggregates import nth_smallest
from reelscope.operators.regression import curve_errors, elastic_net
from reelscope.plans import tags, users
from reelscope.sources.tables import SCHEMAS

LAST_SECOND = 946684799  # Of 1999, UTC.


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_spellings_fold_together():
    cafe = "café scene"
    assert {fold(s) for s in ("Café Scene", " CAFÉ\t\n SCENE ", "Café　scene", "CAFÉ SCENE")} == {cafe}
    assert fold("Straße") == fold("STRASSE") == fold("straẞe") == "strasse"
    assert fold("ΟΔΟΣ") == fold("οδος") and fold(" \n ") == "" and fold("Sci-Fi!") == "sci-fi!"


def test_tag_reports(spark, scratch):
    write(spark, scratch, "tags", [
        (1, 1, "Straße", LAST_SECOND), (1, 1, "STRASSE", LAST_SECOND), (2, 1, " strasse", LAST_SECOND + 1), (2, 1, " strasse", LAST_SECOND + 1),
        (3, 2, "Strasse", LAST_SECOND), (3, 2, "slow", LAST_SECOND), (3, 3, "", LAST_SECOND), (4, 3, "  ", LAST_SECOND), (4, 3, None, LAST_SECOND), (4, 9, None, 1)])
    trend = {tuple(r) for r in tags.tag_monthly_trend(spark, scratch).collect()}
    assert trend == {("strasse", 1999, 12, 3), ("strasse", 2000, 1, 2), ("slow", 1999, 12, 1), ("", 1999, 12, 2)}
    found = {(r.movieId, r.tag): (r.users, r.movies, r.score) for r in tags.movie_tag_relevance(spark, scratch).collect()}
    assert found == {(1, "strasse"): (2, 2, pytest.approx(2 * math.log(3 / 2))), (2, "strasse"): (1, 2, pytest.approx(math.log(3 / 2))),
                     (2, "slow"): (1, 1, pytest.approx(math.log(3))), (3, ""): (2, 1, pytest.approx(2 * math.log(3)))}


def test_cohorts(spark, scratch):
    january_31, february_1 = 949363199, 949363200
    write(spark, scratch, "ratings", [(1, 1, 3.0, february_1), (1, 1, None, january_31), (2, 1, 9.0, january_31), (2, 1, 9.0, january_31), (3, 1, 1.0, february_1)])
    found = {tuple(r) for r in users.user_cohort_retention(spark, scratch).collect()}
    assert found == {(2000, 1, 0, 2, 2, 1.0), (2000, 1, 1, 1, 2, 0.5), (2000, 2, 0, 1, 1, 1.0)}


def test_nth_smallest_cuts_keys_before_the_shuffle(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4900, 1).otherwise(F.col("id")).alias("key"), (F.col("id") * 37 % 5000).alias("value"))
    found = nth_smallest(rows, "key", "value", 100)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange"):]
    first = found.where("key = 1").first()
    assert (first["first"], first["nth"]) == (0, sorted(i * 37 % 5000 for i in range(4900))[99])
    assert found.where("key > 1 and nth is not null").count() == 0 and found.count() == 101


def test_elastic_net_meets_the_optimum_on_correlated_features(spark):
    numbers = np.random.default_rng(1)
    x = numbers.normal(size=(300, 3)) @ [[1, 0.9, 0.3], [0, 0.3, 0.5], [0, 0, 0.2]] * [1, 50, 0.1] + [2000, 0, 3]
    y = 3 * x[:, 0] + 0.2 * x[:, 1] + numbers.normal(size=300) * 2
    rows = [(*map(float, a), 7.0, float(b)) for a, b in zip(x, y)] + [(None, 1.0, 1.0, 7.0, 1.0), (1.0, 1.0, 1.0, 7.0, None)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, constant double, y double")
    found = {r.term: r for r in elastic_net(frame, ["a", "constant", "b", "c"], "y").collect()}
    assert found["constant"].estimate == 0 and found["const"].n == 300
    spread = x.std(axis=0)

    def loss(w):
        error = (y - y.mean()) - (x - x.mean(axis=0)) @ (w * y.std() / spread)
        return np.mean(error ** 2) / (2 * y.var()) + 0.3 / y.std() * np.sum(0.8 * np.abs(w) + 0.2 * w ** 2 / 2)

    best = np.array([found[t].estimate for t in "abc"]) * spread / y.std()
    steps = [loss(best + size * direction) for size in (1e-2, 1e-4) for direction in numbers.normal(size=(500, 3))]
    assert min(steps) >= loss(best)
    error = y - found["const"].estimate - x @ [found[t].estimate for t in "abc"]
    assert error.mean() == pytest.approx(0, abs=1e-9) and found["a"].r2 == pytest.approx(1 - np.sum(error ** 2) / np.sum((y - y.mean()) ** 2))
    shuffled = {r.term: r.estimate for r in elastic_net(frame, ["c", "b", "constant", "a"], "y").collect()}
    assert shuffled == pytest.approx({term: r.estimate for term, r in found.items()})
    flat = elastic_net(frame.withColumn("y", F.lit(4)), ["a", "b"], "y").collect()
    assert [(r.term, r.estimate, r.r2) for r in flat] == [("const", 4.0, None), ("a", 0.0, None), ("b", 0.0, None)]
    assert elastic_net(frame.limit(0), ["a"], "y").count() == 0


def test_known_curves(spark):
    points = spark.createDataFrame([("p", 0.0, 1.0), ("p", 2.0, 5.0), ("p", None, 1.0), ("q", 1.0, None)], "series string, X double, Y double")
    found = {r.curve: r for r in curve_errors(points, {"b": lambda x: x, "a": lambda x: x, "far": lambda x: F.exp(x) + 90}).collect()}
    assert {c: (r.series, r.n, r.bias, r.max_error, r.closest) for c, r in found.items() if c != "far"} == {
        "a": ("p", 2, 2.0, 3.0, True), "b": ("p", 2, 2.0, 3.0, False)}
    assert found["a"].rmse == pytest.approx(math.sqrt(5)) and not found["far"].closest
