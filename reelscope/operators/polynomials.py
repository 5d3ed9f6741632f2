"""How curved a model each point set needs: polynomials compared on points that their fit has not seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.polynomial.legendre import legvander
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.regression import fit_rows, measured

FOLDS = 5
# Point sets and folds whose triangles a task holds at a time.
HELD = 10_000
# Errors below this share of the greatest |y| are rounding, and a lower degree wins within this factor of the least error.
ROUNDING, AS_GOOD = 1e-9, 1.01


def triangle(rows: np.ndarray) -> np.ndarray:
    """The upper triangle that stands for ``rows``: it gives every linear combination of columns the same length."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def held_out_errors(triangles: list[np.ndarray], distinct: list[set], degrees: int) -> list[float]:
    """Sum of squared held-out errors for each degree from 0, up to the last one that every fold can fit."""
    sums = []
    for degree in range(degrees + 1):
        total = 0.0
        for i, held_out in enumerate(triangles):
            rest = [t for j, t in enumerate(triangles) if j != i]
            if len(set().union(*(d for j, d in enumerate(distinct) if j != i))) <= degree:
                return sums
            seen = np.concatenate(rest)
            fit = np.linalg.lstsq(seen[:, :degree + 1], seen[:, -1], rcond=None)[0]
            total += float(np.sum((held_out[:, -1] - held_out[:, :degree + 1] @ fit) ** 2))
        sums.append(total)
    return sums


def compare_degrees(points: DataFrame, degrees: int, group: str = "series", x: str = "X", y: str = "Y", row: str = "row_no") -> DataFrame:
    """``group, degree, n, rmse, best``: the held-out error of least-squares polynomials of degree 0 to ``degrees``.

    A row's fold is ``row`` modulo 5, and each fold is predicted by the fit to
    the others.  A degree is left out for a group if one of these fits has too
    few distinct X.  ``best`` is the lowest degree within 1% of the smallest
    error.

    Every task reduces its rows to one small triangular matrix per group and
    fold (a QR factorization).  Stacked triangles stand for all their rows, so
    both the fits and their errors come from one pass, without the loss of
    precision that sums of powers of X would bring.
    """
    rows = fit_rows(points, x, y).select(F.col(group).alias("key"), F.pmod(row, F.lit(FOLDS)).cast("int").alias("fold"),
                                         F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    extent = measured(rows.groupBy("key").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"), F.max(F.abs("y")).alias("most")))
    # Polynomials of X between -1 and 1 are well told apart.
    scaled = rows.join(extent.select("key", "low", "high"), "key").withColumn(
        "u", F.when(F.col("high") > F.col("low"), (F.col("x") - F.col("low")) / (F.col("high") - F.col("low")) * 2 - 1).otherwise(F.lit(0.0)))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, tuple[np.ndarray, set]] = {}

        def rows_held() -> pd.DataFrame:
            return pd.DataFrame([(key, fold, t.ravel(), sorted(xs)) for (key, fold), (t, xs) in held.items()], columns=["key", "fold", "triangle", "xs"])

        for batch in batches:
            for at, part in batch.groupby(["key", "fold"]):
                matrix = np.column_stack([legvander(part["u"].to_numpy(), degrees), part["y"]])
                xs = set(part["x"].unique()[:degrees + 1])
                if at in held:
                    matrix, xs = np.concatenate([held[at][0], matrix]), set(sorted(xs | held[at][1])[:degrees + 1])
                held[at] = triangle(matrix), xs
            if len(held) > HELD:
                yield rows_held()
                held.clear()
        yield rows_held()

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        folds = [part for _, part in parts.groupby("fold")]
        triangles = [triangle(np.concatenate([t.reshape(-1, degrees + 2) for t in part["triangle"]])) for part in folds]
        sums = held_out_errors(triangles, [set().union(*part["xs"]) for part in folds], degrees)
        return pd.DataFrame({"key": parts["key"].iloc[0], "degree": range(len(sums)), "squares": sums})

    key = rows.schema["key"].dataType.simpleString()
    reduced = scaled.select("key", "fold", "x", "u", "y").mapInPandas(reduce, f"key {key}, fold int, triangle array<double>, xs array<double>")
    errors = reduced.groupBy("key").applyInPandas(choose, f"key {key}, degree int, squares double").join(extent, "key")
    rmse = F.sqrt(F.col("squares") / F.col("n"))
    found = errors.select("key", "degree", "n", F.when(rmse < F.col("most") * ROUNDING, 0.0).otherwise(rmse).alias("rmse"))
    choice = found.groupBy("key").agg(F.min("rmse").alias("least")).join(found, "key").where(F.col("rmse") <= F.col("least") * AS_GOOD)
    lowest = choice.groupBy("key").agg(F.min("degree").alias("lowest"))
    return found.join(lowest, "key").select(F.col("key").alias(group), "degree", "n", "rmse", (F.col("degree") == F.col("lowest")).alias("best"))
