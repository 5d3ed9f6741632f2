"""Penalized straight-line fits of Y on X, one per group (point set).

With one feature, the elastic-net optimum has a closed form in the group's
moments (MLlib standardizes X and Y and leaves the intercept unpenalized):

    w = sign(r) * max(|r| - L*a/sy, 0) / (1 + L*(1-a)/sy)
    slope = w*sy/sx,  intercept = my - slope*mx,  r2 = 2*w*r - w^2

so every group is fitted from one distributed aggregate, and a sweep over
penalty strengths reuses the same moments.  Residuals, metrics, predictions
and grids join the per-group line back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.relational import assemble_features

# The project's default fit: penalty strength and L1 share.
DEFAULT_REG = 0.3
DEFAULT_L1_RATIO = 0.8
# Penalty strengths of the regularization sweep.
SWEEP_REGS = (0.3, 10.0, 20.0, 50.0, 100.0)
# Prediction grid: number of points and the share trimmed from each end.
GRID_POINTS = 100
GRID_SHRINK = 0.05


def fit_rows(points: DataFrame, x: str = "X", y: str = "Y") -> DataFrame:
    """Rows usable for fitting: both X and Y present (never filled)."""
    return points.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def measured(per_group: DataFrame) -> DataFrame:
    """``per_group``, computed now and kept, so that Spark knows its size.

    Spark then broadcasts it to the rows if it is small, and shuffles the rows
    on their group only if it is not.
    """
    kept = per_group.persist()
    kept.count()
    return kept


def fit_moments(points: DataFrame, group: str = "series", x: str = "X", y: str = "Y") -> DataFrame:
    """Per-group ``n, mx, my, sx, sy, r, x_min, x_max`` over the fit rows."""
    rows = fit_rows(points, x, y)
    moments = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("_cov"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"))
    r = F.try_divide(F.col("_cov"), F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("sx") * F.col("sy")))
    return moments.withColumn("r", F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).drop("_cov")


def _standardized_weight(reg: Column, l1_ratio: Column) -> Column:
    r, sy = F.coalesce(F.col("r"), F.lit(0.0)), F.col("sy")
    shrunk = F.greatest(F.abs(r) - reg * l1_ratio / sy, F.lit(0.0))
    return F.signum(r) * shrunk / (F.lit(1.0) + reg * (F.lit(1.0) - l1_ratio) / sy)


def elastic_net_line(moments: DataFrame, reg: float | Column = DEFAULT_REG,
                     l1_ratio: float | Column = DEFAULT_L1_RATIO) -> DataFrame:
    """Add ``slope``, ``intercept`` and training ``r2`` of the penalized line.

    A constant X or Y gives slope 0 and the mean of Y as intercept; r2 is
    NULL when Y is constant.
    """
    reg_c = reg if isinstance(reg, Column) else F.lit(float(reg))
    a_c = l1_ratio if isinstance(l1_ratio, Column) else F.lit(float(l1_ratio))
    degenerate = F.col("sx").isNull() | (F.col("sx") == 0) | (F.col("sy") == 0)
    w = F.when(degenerate, F.lit(0.0)).otherwise(_standardized_weight(reg_c, a_c))
    slope = F.when(degenerate, F.lit(0.0)).otherwise(w * F.col("sy") / F.col("sx"))
    r = F.coalesce(F.col("r"), F.lit(0.0))
    r2 = F.when(F.col("sy").isNull() | (F.col("sy") == 0), F.lit(None).cast("double")) \
        .otherwise(F.lit(2.0) * w * r - w * w)
    return (moments.withColumn("slope", slope)
            .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
            .withColumn("r2", r2))


def fit_lines(points: DataFrame, group: str = "series", x: str = "X", y: str = "Y",
              reg: float = DEFAULT_REG, l1_ratio: float = DEFAULT_L1_RATIO) -> DataFrame:
    """``group, slope, intercept, n`` of each group's penalized line."""
    return elastic_net_line(fit_moments(points, group, x, y), reg, l1_ratio) \
        .select(group, "slope", "intercept", "n")


def regularization_sweep(points: DataFrame, group: str = "series", x: str = "X", y: str = "Y",
                         regs: tuple[float, ...] = SWEEP_REGS,
                         l1_ratio: float = DEFAULT_L1_RATIO) -> DataFrame:
    """The penalized line and r2 at every strength, from one moments aggregate.

    The strengths are a literal array exploded next to each group's moments,
    so the sweep costs one pass over the rows whatever its length.
    """
    moments = fit_moments(points, group, x, y)
    swept = moments.withColumn("reg_param", F.explode(F.array(*[F.lit(float(v)) for v in regs])))
    return elastic_net_line(swept, F.col("reg_param"), l1_ratio) \
        .select(group, "reg_param", "slope", "intercept", "r2")


def predict(rows: DataFrame, lines: DataFrame, group: str = "series", x: str = "X",
            how: str = "inner") -> DataFrame:
    """Add ``prediction = intercept + slope*x`` from each row's group line."""
    joined = rows.join(measured(lines.select(group, "slope", "intercept")), group, how)
    return joined.withColumn("prediction", F.col("intercept") + F.col("slope") * F.col(x)) \
        .drop("slope", "intercept")


def residuals(points: DataFrame, lines: DataFrame, group: str = "series",
              x: str = "X", y: str = "Y") -> DataFrame:
    """Fit rows with ``prediction`` and ``residual = y - prediction``."""
    scored = predict(fit_rows(points, x, y), lines, group, x)
    return scored.withColumn("residual", F.col(y) - F.col("prediction"))


def fit_metrics(scored: DataFrame, group: str = "series", y: str = "Y") -> DataFrame:
    """``mse, rmse, mae, r2`` per group from residual rows, in one aggregate."""
    means = scored.groupBy(group).agg(
        F.avg(F.col("residual") * F.col("residual")).alias("mse"),
        F.avg(F.abs("residual")).alias("mae"),
        F.var_pop(y).alias("_variance"))
    return means.select(
        group, "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("_variance") > 0, F.lit(1.0) - F.col("mse") / F.col("_variance")).alias("r2"))


def prediction_grid(moments_with_line: DataFrame, group: str = "series",
                    points: int = GRID_POINTS, shrink: float = GRID_SHRINK) -> DataFrame:
    """Predictions on ``points`` even X values across each group's range.

    With d = x_max - x_min the grid runs from x_min + shrink*d to
    x_max - shrink*d, ends included.
    """
    d = F.col("x_max") - F.col("x_min")
    lo = F.col("x_min") + F.lit(shrink) * d
    hi = F.col("x_max") - F.lit(shrink) * d
    grid = moments_with_line.select(group, "slope", "intercept", lo.alias("_lo"), hi.alias("_hi"),
                                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + (F.col("point").cast("double") * (F.col("_hi") - F.col("_lo"))) / F.lit(float(points - 1))
    return grid.select(group, F.col("point").cast("int").alias("point"), x.alias("x"),
                       (F.col("intercept") + F.col("slope") * x).alias("prediction"))


def quadratic(x: Column) -> Column:
    """``a0 + a1*x + a2*x^2``; NULL when any coefficient is NULL."""
    return F.col("a0") + F.col("a1") * x + F.col("a2") * x * x


def compare_to_truth(scored: DataFrame, truth: DataFrame, group: str = "series", x: str = "X",
                     curve: Callable[[Column], Column] = quadratic) -> DataFrame:
    """Add ``y_true``, the value at ``x`` of each group's known curve, if any.

    ``curve`` builds the value from ``x`` and the columns of ``truth``, which
    has one row per group.
    """
    joined = scored.join(truth, group, "left")
    return joined.withColumn("y_true", curve(F.col(x))).select(*scored.columns, "y_true")


def curve_errors(points: DataFrame, curves: dict[str, Callable[[Column], Column]], group: str = "series",
                 x: str = "X", y: str = "Y") -> DataFrame:
    """``group, curve, n, bias, rmse, max_error, closest`` of every curve for every group, from one pass.

    ``curves`` are any functions from a column of X to one of Y, by name.
    ``closest`` marks the group's curve with the smallest ``rmse``, the first by
    name of several.
    """
    rows = fit_rows(points, x, y).select(group, *((F.col(y) - curve(F.col(x))).alias(f"_{i}") for i, curve in enumerate(curves.values())))
    errors = [F.struct(F.lit(name).alias("curve"), F.avg(f"_{i}").alias("bias"), F.sqrt(F.avg(F.col(f"_{i}") * F.col(f"_{i}"))).alias("rmse"),
                       F.max(F.abs(f"_{i}")).alias("max_error")) for i, name in enumerate(curves)]
    measures = rows.groupBy(group).agg(F.count("*").alias("n"), F.array(*errors).alias("errors"))
    closest = F.array_min(F.transform("errors", lambda e: F.struct(e["rmse"], e["curve"])))["curve"]
    return (measures.select(group, "n", closest.alias("best"), F.inline("errors"))
            .select(group, "curve", "n", "bias", "rmse", "max_error", (F.col("curve") == F.col("best")).alias("closest")))


def elastic_net(rows: DataFrame, features: Sequence[str], y: str = "Y", reg: float = DEFAULT_REG,
                l1_ratio: float = DEFAULT_L1_RATIO) -> DataFrame:
    """``term, estimate, n, r2`` of the penalized fit of ``y`` on any list of numeric columns.

    Rows with a NULL in any of the columns are left out.  All comes from one
    pass that measures means and covariances, so only
    ``len(features)**2`` numbers reach the driver, where coordinate descent
    finds the exact optimum.  Terms are ``const``, which isn't penalized, and
    the features; a constant feature has estimate 0.  ``r2`` is NULL if ``y`` is
    constant, and no rows give no terms.
    """
    columns = [*features, y]
    cells = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    known = rows.dropna(subset=columns).select(*(F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)))
    found = known.agg(F.count("*").alias("n"), *(F.avg(f"_{i}").alias(f"m{i}") for i in range(len(columns))),
                      *(F.covar_pop(f"_{i}", f"_{j}").alias(f"c{i}_{j}") for i, j in cells)).first()
    schema = "term string, estimate double, n long, r2 double"
    if not found["n"]:
        return rows.sparkSession.createDataFrame([], schema)
    covariance = np.zeros((len(columns), len(columns)))
    for i, j in cells:
        covariance[i, j] = covariance[j, i] = found[f"c{i}_{j}"]
    scale = np.sqrt(np.diag(covariance))
    standard = covariance / np.outer(scale, scale).clip(min=np.finfo(float).tiny)
    weights, spread = np.zeros(len(features)), scale[-1]
    if spread > 0:
        weights = coordinate_descent(standard[:-1, :-1], standard[:-1, -1], reg / spread, l1_ratio)
    estimates = np.divide(weights * spread, scale[:-1], out=np.zeros(len(features)), where=scale[:-1] > 0)
    r2 = float(2 * weights @ standard[:-1, -1] - weights @ standard[:-1, :-1] @ weights) if spread > 0 else None
    const = found[f"m{len(features)}"] - sum(e * found[f"m{i}"] for i, e in enumerate(estimates))
    terms = [("const", const), *zip(features, estimates)]
    return rows.sparkSession.createDataFrame([(term, float(value), found["n"], r2) for term, value in terms], schema)


def coordinate_descent(correlations: np.ndarray, with_y: np.ndarray, reg: float, l1_ratio: float) -> np.ndarray:
    """The weights at the minimum of ``w'Cw/2 - w'c + reg * sum(a*|w| + (1-a)*w^2/2)``; 0 for constant features."""
    weights = np.zeros(len(with_y))
    for _ in range(1_000_000):
        largest = 0.0
        for j in np.flatnonzero(np.diag(correlations) > 0):
            rest = with_y[j] - correlations[j] @ weights + weights[j]
            new = np.sign(rest) * max(abs(rest) - reg * l1_ratio, 0.0) / (1 + reg * (1 - l1_ratio))
            largest, weights[j] = max(largest, abs(new - weights[j])), new
        if largest < 1e-15:
            break
    return weights


def fit_features(rows: DataFrame, features: Sequence[str], y: str = "Y",
                 reg: float = DEFAULT_REG, l1_ratio: float = DEFAULT_L1_RATIO) -> LinearRegressionModel:
    """The penalized fit of ``y`` on several columns, over the rows that have all of them."""
    known = assemble_features(rows.dropna(subset=[*features, y]), features)
    return LinearRegression(labelCol=y, regParam=reg, elasticNetParam=l1_ratio).fit(known)


def fit_traces(points: DataFrame, group: str = "series", x: str = "X", y: str = "Y",
               reg: float = DEFAULT_REG, l1_ratio: float = DEFAULT_L1_RATIO) -> DataFrame:
    """``group, iterations, loss_history`` of each group's fit by coordinate descent from a flat line.

    With one feature, the first step reaches the optimum, so a fit takes one
    iteration, or none where the line stays flat.  The history holds the loss
    before the first and after each iteration, on standardized X and Y:

        (1 - r2)/2 + L/sy * (a*|w| + (1-a)*w^2/2)
    """
    lines = elastic_net_line(fit_moments(points, group, x, y), reg, l1_ratio)
    w = F.col("slope") * F.col("sx") / F.col("sy")
    start = F.when(F.col("sy") > 0, F.lit(0.5)).otherwise(F.lit(0.0))
    end = (1 - F.col("r2")) / 2 + F.lit(reg) / F.col("sy") * (l1_ratio * F.abs(w) + (1 - l1_ratio) * w * w / 2)
    moved = F.col("slope") != 0
    return lines.select(group, moved.cast("int").alias("iterations"),
                        F.when(moved, F.array(start, end)).otherwise(F.array(start)).alias("loss_history"))


def quadratic_fit(points: DataFrame, group: str = "series", x: str = "X", y: str = "Y") -> DataFrame:
    """Least-squares ``Y = a0 + a1*X + a2*X^2`` per group, with ``r2`` and ``n``.

    X is centred on its group mean before the power sums are taken (a second
    pass), which keeps the 3x3 normal equations well conditioned; they are
    solved by Cramer's rule in column arithmetic and mapped back to X.
    Coefficients are NULL when the system is singular (fewer than three
    distinct X values).  ``r2`` comes from a residual pass.
    """
    rows = fit_rows(points, x, y)
    means = measured(rows.groupBy(group).agg(F.avg(x).alias("_mx"), F.avg(y).alias("_my")))
    u = F.col(x) - F.col("_mx")
    v = F.col(y) - F.col("_my")
    sums = rows.join(means, group).groupBy(group, "_mx", "_my").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(u).alias("s1"), F.sum(u * u).alias("s2"), F.sum(u * u * u).alias("s3"),
        F.sum(u * u * u * u).alias("s4"),
        F.sum(v).alias("t0"), F.sum(u * v).alias("t1"), F.sum(u * u * v).alias("t2"))
    n = F.col("n").cast("double")
    s1, s2, s3, s4 = (F.col(c) for c in ("s1", "s2", "s3", "s4"))
    t0, t1, t2 = (F.col(c) for c in ("t0", "t1", "t2"))

    def det3(a11, a12, a13, a21, a22, a23, a31, a32, a33):
        return a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31)

    det = det3(n, s1, s2, s1, s2, s3, s2, s3, s4)
    scale = n * s2 * s4
    ok = (F.col("n") >= 3) & (F.abs(det) > F.lit(1e-12) * F.abs(scale))
    c0 = F.when(ok, det3(t0, s1, s2, t1, s2, s3, t2, s3, s4) / det)
    c1 = F.when(ok, det3(n, t0, s2, s1, t1, s3, s2, t2, s4) / det)
    c2 = F.when(ok, det3(n, s1, t0, s1, s2, t1, s2, s3, t2) / det)
    m = F.col("_mx")
    solved = measured(sums.select(
        group, "n", "_mx", "_my",
        (F.col("_my") + c0 - c1 * m + c2 * m * m).alias("a0"),
        (c1 - F.lit(2.0) * c2 * m).alias("a1"),
        c2.alias("a2")))
    fitted = rows.join(solved.select(group, "a0", "a1", "a2", "_my"), group)
    e = F.col(y) - (F.col("a0") + F.col("a1") * F.col(x) + F.col("a2") * F.col(x) * F.col(x))
    dev = F.col(y) - F.col("_my")
    r2 = fitted.groupBy(group).agg(
        F.when(F.sum(dev * dev) > 0, F.lit(1.0) - F.sum(e * e) / F.sum(dev * dev)).alias("r2"))
    return solved.join(r2, group, "left").select(group, "a0", "a1", "a2", "r2", F.col("n").cast("long").alias("n"))
