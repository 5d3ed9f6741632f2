"""Curve-fitting jobs over the point sets (``xy_points``, ``xy_series``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import regression as reg
from reelscope.operators.polynomials import compare_degrees
from reelscope.operators.robust import robust_lines
from reelscope.sources.tables import read_table

GROUP = "series"
HIGHEST_DEGREE = 5

# Curves that point sets are compared with.
KNOWN_CURVES = {
    "line": lambda x: 2.37 * x + 7,
    "parabola": lambda x: -1.5 * x * x + 3 * x + 4,
    "arch": lambda x: -10 * x * x + 500 * x - 25,
    "cubic": lambda x: x * x * x - 2 * x * x,
    "wave": lambda x: 5 + 4 * F.sin(x),
}


def _points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "xy_points")


def _default_moments(points: DataFrame) -> DataFrame:
    return reg.elastic_net_line(reg.fit_moments(points, GROUP))


def xy_elastic_net_fit(spark: SparkSession, base: str) -> DataFrame:
    """Default penalized line (L = 0.3, a = 0.8) per point set: slope, intercept, n."""
    return reg.fit_lines(_points(spark, base), GROUP).orderBy(GROUP)


def xy_fit_loss_history(spark: SparkSession, base: str) -> DataFrame:
    """Objective value before the first and after each solver iteration of the default fit."""
    traces = reg.fit_traces(_points(spark, base), GROUP)
    return (traces.select(GROUP, F.posexplode("loss_history").alias("iteration", "loss"))
            .orderBy(GROUP, "iteration"))


def xy_fit_iterations(spark: SparkSession, base: str) -> DataFrame:
    """Number of solver iterations of the default fit per point set."""
    return reg.fit_traces(_points(spark, base), GROUP).select(GROUP, "iterations").orderBy(GROUP)


def xy_fit_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Residual of every fit row under its point set's default line."""
    points = _points(spark, base)
    scored = reg.residuals(points, reg.fit_lines(points, GROUP), GROUP)
    return scored.select(GROUP, "row_no", "X", "Y", "prediction", "residual")


def xy_fit_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared of each default line on its fit rows."""
    points = _points(spark, base)
    scored = reg.residuals(points, reg.fit_lines(points, GROUP), GROUP)
    return reg.fit_metrics(scored, GROUP).orderBy(GROUP)


def xy_regularization_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Line and R squared at penalty strengths 0.3, 10, 20, 50 and 100."""
    return reg.regularization_sweep(_points(spark, base), GROUP).orderBy(GROUP, "reg_param")


def xy_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Every point of a fitted set scored by its default line (NULL X gives NULL)."""
    points = _points(spark, base)
    scored = reg.predict(points, reg.fit_lines(points, GROUP), GROUP)
    return scored.select(GROUP, "row_no", "X", "prediction")


def xy_prediction_curve(spark: SparkSession, base: str) -> DataFrame:
    """Default line on 100 even X values across each set's range, 5% in from each end."""
    return reg.prediction_grid(_default_moments(_points(spark, base)), GROUP).orderBy(GROUP, "point")


def xy_compare_to_truth(spark: SparkSession, base: str) -> DataFrame:
    """Observed, predicted and known true Y for every fit row."""
    points = _points(spark, base)
    scored = reg.residuals(points, reg.fit_lines(points, GROUP), GROUP)
    compared = reg.compare_to_truth(scored, read_table(spark, base, "xy_series"), GROUP)
    return compared.select(GROUP, "row_no", "X", "Y", "prediction", "y_true")


def xy_column_extent(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest X and Y, and the row count, of each point set."""
    points = _points(spark, base)
    return (points.groupBy(GROUP).agg(
        F.min("X").alias("x_min"), F.max("X").alias("x_max"),
        F.min("Y").alias("y_min"), F.max("Y").alias("y_max"),
        F.count(F.lit(1)).alias("rows"))
        .orderBy(GROUP))


def xy_known_curves(spark: SparkSession, base: str) -> DataFrame:
    """How far each point set lies from each known curve, and which curve is the closest."""
    return reg.curve_errors(_points(spark, base), KNOWN_CURVES, GROUP).orderBy(GROUP, "curve")


def xy_fit_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole curve-fitting job, one row per point set.

    Columns: the default line and its n; the solver's iteration count
    and loss history; training metrics; the regularization sweep; the
    100-point prediction grid; the set's description and known curve with the
    RMSE of the line against that curve on the fit rows.
    """
    points = _points(spark, base)
    series = read_table(spark, base, "xy_series")
    moments = reg.measured(_default_moments(points))
    lines = moments.select(GROUP, "slope", "intercept", "n")
    scored = reg.residuals(points, lines, GROUP)
    metrics = reg.fit_metrics(scored, GROUP)
    traces = reg.fit_traces(points, GROUP)
    sweep = (reg.regularization_sweep(points, GROUP)
             .groupBy(GROUP).agg(F.array_sort(F.collect_list(
                 F.struct("reg_param", "slope", "intercept", "r2"))).alias("sweep")))
    grid = (reg.prediction_grid(moments, GROUP)
            .groupBy(GROUP).agg(F.array_sort(F.collect_list(
                F.struct("point", "x", "prediction"))).alias("curve")))
    truth = (reg.compare_to_truth(scored, series, GROUP)
             .groupBy(GROUP).agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("y_true"), 2)))
                                 .alias("rmse_vs_truth")))
    return (lines.join(traces, GROUP, "left")
            .join(metrics, GROUP, "left")
            .join(sweep, GROUP, "left")
            .join(grid, GROUP, "left")
            .join(series, GROUP, "left")
            .join(truth, GROUP, "left")
            .orderBy(GROUP))


def xy_quadratic_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares quadratic ``Y = a0 + a1*X + a2*X^2`` per point set, with R squared.

    Several point sets follow known quadratics that a straight line fits
    poorly; this fit can be compared with the series table's true curve.
    """
    return reg.quadratic_fit(_points(spark, base), GROUP).orderBy(GROUP)


def xy_curve_choice(spark: SparkSession, base: str) -> DataFrame:
    """The error of polynomials of degree 0 to 5 on points that their fit has not seen, and the degree each point set needs."""
    return compare_degrees(_points(spark, base), HIGHEST_DEGREE, GROUP).orderBy(GROUP, "degree")


def xy_robust_fit(spark: SparkSession, base: str) -> DataFrame:
    """A line per point set that gross outliers hardly move."""
    return robust_lines(_points(spark, base), GROUP).orderBy(GROUP)
