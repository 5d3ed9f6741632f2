"""Histogram bins against NumPy and the edge rules."""

import numpy as np
import pytest

from reelscope.operators.histogram import histogram, weighted_histogram


def _counts(spark, values, weights=None):
    if weights is None:
        df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "v double")
        out = histogram(df, "v")
    else:
        df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(values, weights)], "v double, w long")
        out = weighted_histogram(df, "v", "w")
    rows = out.collect()
    assert [r.bin for r in rows] == list(range(50))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_numpy_on_integers(spark, seed):
    rng = np.random.default_rng(seed)
    lo, span = int(rng.integers(-50, 50)), int(rng.integers(1, 300))
    values = rng.integers(lo, lo + span + 1, size=500)
    rows = _counts(spark, values.tolist())
    expected, edges = np.histogram(values.astype(float), bins=50)
    assert [r["count"] for r in rows] == expected.tolist()
    assert rows[0].lo == edges[0] and rows[-1].hi == pytest.approx(edges[-1])


def test_matches_numpy_on_doubles(spark):
    values = np.random.default_rng(7).normal(3.0, 1.0, 1000)
    rows = _counts(spark, values.tolist())
    expected, _ = np.histogram(values, bins=50)
    assert [r["count"] for r in rows] == expected.tolist()


def test_maximum_in_last_bin_constant_and_empty(spark):
    rows = _counts(spark, [0.0, 1.0, 2.0, 10.0, None, float("nan")])
    assert rows[-1]["count"] == 1 and sum(r["count"] for r in rows) == 4
    const = _counts(spark, [3.0] * 7)
    assert const[0].lo == 2.5 and const[-1].hi == 3.5 and const[25]["count"] == 7
    assert sum(r["count"] for r in const) == 7
    empty = _counts(spark, [None])
    assert empty[0].lo == 0.0 and empty[-1].hi == 1.0 and all(r["count"] == 0 for r in empty)


def test_weighted_equals_raw(spark):
    rng = np.random.default_rng(11)
    raw = rng.integers(-3, 60, size=400).tolist()
    values, weights = np.unique(raw, return_counts=True)
    a = [r["count"] for r in _counts(spark, raw)]
    b = [r["count"] for r in _counts(spark, values.tolist(), weights.tolist())]
    assert a == b
