"""Held-out polynomial errors and robust lines against brute force, on made-up points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.operators.polynomials import compare_degrees
from reelscope.operators.robust import robust_lines

NUMBERS = np.random.default_rng(11)


def points_of(spark, sets):
    rows = [(name, i, float(a), float(b)) for name, (x, y) in sets.items() for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows + [(name, 1, None, 1.0) for name in sets] + [("none", 1, 1.0, None)],
                                 "series string, row_no long, X double, Y double").repartition(5)


def test_degrees_equal_brute_force(spark):
    x = NUMBERS.normal(size=400) * 3 + 2000
    few = np.repeat([1.0, 2.0, 3.0], 10)
    sets = {"cubic": (x, (x - 2000) ** 3 - 5 * x + NUMBERS.normal(size=400)), "exact": (x, 1e6 + (x - 1990) ** 2), "flat": (x, np.full(400, 7.0)),
            "few": (few, few + NUMBERS.normal(size=30)), "one": ([1.0], [2.0]), "two": ([1.0, 4.0], [2.0, 3.0])}
    found = {}
    for r in compare_degrees(points_of(spark, sets), 5).collect():
        found.setdefault(r.series, {})[r.degree] = r
    assert {name: sorted(rows) for name, rows in found.items()} == {
        **dict.fromkeys(("cubic", "exact", "flat"), [0, 1, 2, 3, 4, 5]), "few": [0, 1, 2], "two": [0]}
    for name in ("cubic", "few"):
        x, y = map(np.asarray, sets[name])
        fold = np.arange(len(x)) % 5
        for degree, row in found[name].items():
            error = np.concatenate([y[fold == f] - np.polynomial.Polynomial.fit(x[fold != f], y[fold != f], degree)(x[fold == f]) for f in range(5)])
            assert row.rmse == pytest.approx(np.sqrt(np.mean(error ** 2)), rel=1e-9) and row.n == len(x)
    best = {name: [d for d, r in rows.items() if r.best] for name, rows in found.items()}
    assert best["cubic"] == [3] and best["exact"] == [2] and best["flat"] == [0] and best["two"] == [0]
    assert found["exact"][2].rmse == 0 and found["exact"][1].rmse > 0


def loss(line, x, y, cut=1.35):
    slope, intercept, scale = line
    assert scale > 0
    z = np.abs(np.asarray(y) - intercept - slope * np.asarray(x)) / scale
    return np.sum(scale + scale * np.where(z <= cut, z * z, 2 * cut * z - cut * cut))


def test_robust_lines_reach_the_least_loss(spark):
    x = NUMBERS.normal(size=300) * 10 + 500
    y = 3 * x - 40 + NUMBERS.normal(size=300)
    gross = np.where(np.arange(300) % 7 == 0, 1e5, y)
    sets = {"clean": (x, y), "gross": (x, gross), "heavy": (x, y + NUMBERS.standard_cauchy(300)), "moved": (x, 2 * gross + 9),
            "level": (np.full(300, 4.1), gross), "uneven": (np.full(150, 7.3), y[:150]), "exact": (x, np.where(np.arange(300) % 4 == 0, y + 50, 2 * x + 1)), "one": ([3.0], [8.0]),
            "line": ([1.0, 2.0, 3.0], [2.0, 4.0, 6.0]), "flat": (x, np.full(300, 2.0))}
    found = {r.series: r for r in robust_lines(points_of(spark, sets)).collect()}
    assert found.keys() == sets.keys() and found["gross"].n == 300
    for name in ("clean", "gross", "heavy", "level", "uneven"):
        line = np.array([found[name].slope, found[name].intercept, found[name].scale])
        least = loss(line, *sets[name])
        # The loss is convex, so no small step may lower it.  Steps of slope turn the line about the middle of its points.
        for size in (1e-1, 1e-3, 1e-5):
            for turn, shift, scale in NUMBERS.normal(size=(200, 3)) * size * line[2]:
                tried = line + [turn / 10, shift - turn / 10 * np.mean(sets[name][0]), scale]
                tried[2] = max(tried[2], line[2] / 2)
                assert loss(tried, *sets[name]) >= least * (1 - 1e-12), name
    assert found["gross"].slope == pytest.approx(3, abs=0.05) and found["level"].slope == 0
    assert (found["moved"].slope, found["moved"].scale) == pytest.approx((2 * found["gross"].slope, 2 * found["gross"].scale), rel=1e-6)
    assert (found["exact"].slope, found["exact"].intercept, found["exact"].scale) == pytest.approx((2, 1, 0), abs=1e-6)
    assert (found["line"].slope, found["line"].scale) == (pytest.approx(2), 0) and tuple(found["one"])[1:] == (0, 8, 0, 1)
    assert (found["flat"].slope, found["flat"].intercept, found["flat"].scale) == (0, 2, 0)
    assert robust_lines(points_of(spark, sets).where(F.lit(False))).count() == 0
