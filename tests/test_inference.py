"""Least-squares inference against NumPy computations on the same rows."""

import os

import numpy as np
import pytest

import t_reference as student_t_reference

from reelscope.functions import student_t
from reelscope.sources.tables import read_table


@pytest.fixture(scope="module")
def frames(spark, data_root):
    points = read_table(spark, os.path.join(data_root, "sf0.001"), "xy_points").cache()
    pdf = points.toPandas().dropna(subset=["X", "Y"]).sort_values("row_no")
    return points, {s: g for s, g in pdf.groupby("series")}


def test_student_t_values(spark):
    rows = [(2.228138852, 10.0), (0.0, 5.0), (12.706204736, 1.0), (1.984467455, 98.0), (None, 5.0), (1.0, 0.0),
            (30.0, 1538.0), (0.4, 13998.0), (-3.3, 3.0), (1.0, 2.0)]
    df = spark.createDataFrame(rows, "t double, dof double")
    out = student_t.with_quantile(student_t.with_two_sided_p(df, "t", "dof", "p"), 0.975, "dof", "q").collect()
    by_row = {(r.t, r.dof): r for r in out}
    assert by_row[(2.228138852, 10.0)].p == pytest.approx(0.05, rel=1e-8)
    assert by_row[(0.0, 5.0)].p == 1.0
    assert by_row[(12.706204736, 1.0)].q == pytest.approx(12.706204736, rel=1e-9)
    assert by_row[(1.984467455, 98.0)].q == pytest.approx(1.984467455, rel=1e-9)
    assert by_row[(None, 5.0)].p is None and by_row[(1.0, 0.0)].p is None and by_row[(1.0, 0.0)].q is None
    for r in out:
        if r.t is None or r.dof <= 0:
            continue
        expected_p = float(student_t_reference.two_sided_p(np.array([r.t]), np.array([r.dof]))[0])
        expected_q = float(student_t_reference.quantile(np.array([0.975]), np.array([r.dof]))[0])
        assert r.p == pytest.approx(expected_p, rel=1e-9, abs=1e-300)
        assert r.q == pytest.approx(expected_q, rel=1e-9)
