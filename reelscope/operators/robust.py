"""Lines that gross outliers hardly move: Huber's loss with a scale of its own."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelscope.operators.regression import fit_moments, fit_rows

# Residuals beyond so many scales count by their size instead of their square.
CUT = 1.35
# Below this share of Y's spread, a scale is rounding and stands for zero.
NO_SCALE = 1e-12
PASSES = 200


@dataclass
class Line:
    """A candidate in standardized units, ``v = intercept + slope * u``."""

    intercept: float
    slope: float
    scale: float


def next_lines(line: Line, sums: Row, cut: float) -> list[Line]:
    """Two better candidates, from the sums that ``line`` left over the rows.

    The first is the exact optimum if the same rows stay outliers.  The second,
    a step of reweighted least squares, is less bold but never worse.
    """
    inner = np.array([[sums.i, sums.iu], [sums.iu, sums.iuu]])
    pull = cut * np.linalg.pinv(inner, hermitian=True) @ [sums.o, sums.ou]
    move = np.linalg.pinv(inner, hermitian=True) @ [sums.ir, sums.iur]
    squares = max(0.0, sums.irr - move @ [sums.ir, sums.iur])
    room = sums.n - cut ** 2 * (sums.n - sums.i) - pull @ inner @ pull
    found = []
    if room > 1e-9 * sums.n:
        scale = float(np.sqrt(squares / room))
        a, b = move + scale * pull
        found.append(Line(line.intercept + a, line.slope + b, scale))
    weights = np.array([[sums.w, sums.wu], [sums.wu, sums.wuu]])
    a, b = np.linalg.pinv(weights, hermitian=True) @ [sums.wr, sums.wur]
    found.append(Line(line.intercept + a, line.slope + b, float(np.sqrt((sums.irr + cut ** 2 * line.scale ** 2 * (sums.n - sums.i)) / sums.n))))
    return found


def robust_lines(points: DataFrame, group: str = "series", x: str = "X", y: str = "Y", cut: float = CUT) -> DataFrame:
    """``group, slope, intercept, scale, n`` of each group's line of least ``sum(s + s * H(r / s))``.

    ``H(z)`` is ``z**2`` up to ``cut`` and grows in a straight line beyond, and
    the scale ``s`` is fitted too.  It is 0 if so many points lie on one line
    that the others don't count.  If all X are equal, the slope is 0.

    The sum has one lowest value.  Every pass measures the candidates of all
    groups at once and reduces the rows to a few sums each; these, one row per
    candidate, are all that reaches the driver.
    """
    spark = points.sparkSession
    schema = f"{group} {points.schema[group].dataType.simpleString()}, slope double, intercept double, scale double, n long"
    moments = {m[group]: spread(m) for m in fit_moments(points, group, x, y).collect()}
    rows = fit_rows(points, x, y).select(F.col(group).alias("key"), F.col(x).alias("x"), F.col(y).alias("y"))
    best = {key: Line(0.0, m["r"], float(np.sqrt(1 - m["r"] ** 2))) for key, m in moments.items()}
    least = dict.fromkeys(best, np.inf)
    tried = {key: [line] for key, line in best.items() if moments[key]["sy"] > 0}
    for _ in range(PASSES):
        if not tried:
            break
        for key, measured in measure(rows, moments, tried, cut).items():
            candidate, sums = min(zip(tried[key], measured), key=lambda found: found[1].loss)
            old, before, best[key] = best[key], least[key], candidate
            least[key] = sums.loss
            if sums.loss > before:
                best[key], least[key] = old, before
            moved = max(abs(candidate.intercept - old.intercept), abs(candidate.slope - old.slope), abs(candidate.scale - old.scale))
            if sums.loss >= before * (1 - 1e-15) or candidate.scale <= NO_SCALE or (before < np.inf and moved <= 1e-11 * candidate.scale):
                del tried[key]
            else:
                tried[key] = next_lines(candidate, sums, cut)
    found = []
    for key, line in best.items():
        m = moments[key]
        slope = line.slope * m["sy"] / m["sx"] if m["sx"] > 0 else 0.0
        scale = line.scale * m["sy"] if line.scale > NO_SCALE else 0.0
        found.append((key, float(slope), float(m["my"] + line.intercept * m["sy"] - slope * m["mx"]), float(scale), m["n"]))
    return spark.createDataFrame(found, schema)


def spread(moments: Row) -> dict:
    """``moments`` with spreads of exactly 0 for equal values, where rounding may leave a trace."""
    sx = 0.0 if moments["x_min"] == moments["x_max"] else moments["sx"]
    sy = 0.0 if moments["sy"] <= 1e-14 * abs(moments["my"]) else moments["sy"]
    return moments.asDict() | {"sx": sx, "sy": sy, "r": (moments["r"] or 0.0) if sx and sy else 0.0}


def measure(rows: DataFrame, moments: dict, tried: dict[object, list[Line]], cut: float) -> dict[object, list[Row]]:
    """The loss of every candidate and the sums that lead to the next ones, from one pass over the rows."""
    lines = [(key, i, m["mx"], m["sx"] or 1.0, m["my"], m["sy"], float(line.intercept), float(line.slope), float(line.scale))
             for key, found in tried.items() for m in [moments[key]] for i, line in enumerate(found)]
    kind = rows.schema["key"].dataType.simpleString()
    candidates = rows.sparkSession.createDataFrame(lines, f"key {kind}, number int, mx double, sx double, my double, sy double, a double, b double, s double")
    u = (F.col("x") - F.col("mx")) / F.col("sx")
    left = rows.join(candidates, "key").withColumn("u", u).withColumn("r", (F.col("y") - F.col("my")) / F.col("sy") - F.col("a") - F.col("b") * F.col("u"))
    inner = F.abs("r") <= cut * F.col("s")
    r, u, s = F.col("r"), F.col("u"), F.col("s")
    loss = F.when(inner & (s > 0), s + r * r / s).when(inner, F.lit(0.0)).otherwise(s + 2 * cut * F.abs(r) - cut * cut * s)
    i, o = F.when(inner, 1.0).otherwise(0.0), F.when(inner, 0.0).otherwise(F.signum(r))
    w = F.when(inner, 1.0).otherwise(cut * s / F.abs(r))
    terms = {"loss": loss, "i": i, "iu": i * u, "iuu": i * u * u, "ir": i * r, "iur": i * u * r, "irr": i * r * r, "o": o, "ou": o * u,
             "w": w, "wu": w * u, "wuu": w * u * u, "wr": w * r, "wur": w * u * r}
    sums = left.groupBy("key", "number").agg(F.count("*").alias("n"), *(F.sum(term).alias(name) for name, term in terms.items()))
    found: dict[object, list[Row]] = {}
    for row in sorted(sums.collect(), key=lambda row: row["number"]):
        found.setdefault(row["key"], []).append(row)
    return found
