"""Whitening of vectors by Chebyshev-filtered subspace iteration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import saved

# Whole numbers up to this size are summed and centred without rounding.
LARGEST = 2 ** 40

# The search keeps more directions than components are wanted, which parts these from the rest faster.
GUARD = 1.75

# One filtering may make the first component outgrow the last by this much, and takes at most so many passes.
GROWTH, PASSES = 1e8, 12

# Components are certified once the covariance turns none of them by more than this share of the largest variance.
RESIDUAL = 1e-13
MOST_TURNS = 200

# Components with a smaller share of the largest variance are rounding errors.
NO_VARIANCE = 1e-11


class Moments:
    """The number of vectors and the exact sum of each of their entries."""

    def __init__(self, table: DataFrame):
        found = (table.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
                 .agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("sum"), F.count("*").alias("n")).orderBy("at").collect())
        self.n = found[0]["n"] if found else 0
        sums = [int(row["sum"]) for row in found]
        # The mean as a whole number and a remainder, so that centring loses no digit.
        self.whole = np.array([s // self.n for s in sums], np.int64)
        self.rest = np.array([s % self.n for s in sums], np.int64)

    def scaled(self, vectors: pd.Series) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, exactly, as doubles only where longs are too short."""
        apart = np.stack(vectors) - self.whole
        if self.n * (np.abs(apart).max(initial=0) + 1.0) < 2 ** 62:
            return self.n * apart - self.rest
        return self.n * apart.astype(float) - self.rest

    def centred(self, vectors: pd.Series) -> np.ndarray:
        return np.stack(vectors) - self.whole - self.rest / self.n


def covariance_product(table: DataFrame, moments: Moments) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of all vectors with a matrix, in one pass and without forming it."""

    def product(directions: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(directions.shape)
            for batch in batches:
                if len(batch):
                    x = moments.centred(batch["vector"])
                    total += x.T @ (x @ directions)
            yield pd.DataFrame({"at": np.arange(total.size), "part": total.ravel()})

        cells = table.select("vector").mapInPandas(partial, "at long, part double").groupBy("at").agg(F.sum("part").alias("total"))
        found = cells.toPandas().sort_values("at")["total"].to_numpy()
        return found.reshape(directions.shape) / moments.n

    return product


def rotated(directions: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rayleigh-Ritz: variances by falling size, and the directions and their images turned to them."""
    small = directions.T @ images
    variances, turn = np.linalg.eigh((small + small.T) / 2)
    return variances[::-1], directions @ turn[:, ::-1], images @ turn[:, ::-1]


def filtered(product: Callable, directions: np.ndarray, images: np.ndarray, variances: np.ndarray, wanted: int) -> np.ndarray:
    """Apply a Chebyshev polynomial of the covariance that stays small between zero and the smallest variance found.

    A covariance has no variance below zero, so this interval covers all that
    is unwanted.  Above it, the polynomial grows with the variance.
    """
    middle = max(variances[-1], 1e-14 * variances[0]) / 2
    first, last = (math.acosh(max(1.0, v / middle - 1)) for v in (variances[0], variances[wanted - 1]))
    passes = int(min(PASSES, max(1, math.log(GROWTH) / max(first - last, 1e-9))))
    before, now = directions, images / middle - directions
    for _ in range(passes - 1):
        before, now = now, 2 * (product(now) / middle - now) - before
    return now / np.linalg.norm(now, axis=0)


def principal_components(product: Callable, width: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` directions of the largest variances, these variances, and the covariance of the directions as measured."""
    size = min(width, math.ceil(GUARD * count))
    directions = np.linalg.qr(np.random.default_rng(31).normal(size=(width, size)))[0]
    least = np.inf
    for _ in range(MOST_TURNS):
        variances, directions, images = rotated(directions, product(directions))
        wanted = max(1, int((variances[:count] > NO_VARIANCE * variances[0]).sum()))
        apart = np.linalg.norm(images - directions * variances, axis=0)[:wanted].max()
        # Rounding may stop the residual a little above the bound; then it no longer falls.
        if apart <= RESIDUAL * variances[0] or (apart > least / 2 and apart <= 100 * RESIDUAL * variances[0]):
            chosen = np.linalg.qr(directions[:, :wanted])[0]
            measured = chosen.T @ product(chosen)
            return chosen, np.diag(measured).copy(), measured
        least = min(least, apart)
        directions = np.linalg.qr(filtered(product, directions, images, variances, wanted))[0]
    raise ArithmeticError(f"the components were not certified within {MOST_TURNS} turns")


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Project ``vectors`` (``vec_id, vector`` of whole numbers) on their largest principal components, each scaled to variance 1.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``, one row for each vector and component, counted from 1 by
    falling variance.  ``deviation`` is the exact sum of squares of ``n`` times
    the vector's distance from the mean, or null beyond the range of a long;
    ``explained`` is the component's share of all variance; ``identity_error``
    says how far the covariance of the results is from the identity.

    Vectors that are null, empty or hold a null or a number beyond 2**40 are
    left out.  So are those whose length isn't the most frequent one, of equally
    frequent ones the greatest.  Repeated rows count each time.  There are fewer
    components where fewer directions have any variance, and no rows where none
    has.  Other columns are ignored.

    The covariance is never formed.  Each pass over the vectors multiplies it
    with a few directions, and only these products reach the driver.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    known = vectors.where((F.size("vector") > 0) & usable).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    lengths = known.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    width = (lengths.first() or [0])[0]
    table = saved(known.where(F.size("vector") == width))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    moments = Moments(table)

    @F.pandas_udf("double")
    def square(batch: pd.Series) -> pd.Series:
        return pd.Series((moments.centred(batch) ** 2).sum(axis=1))

    trace = table.agg(F.sum(square("vector"))).first()[0] / moments.n
    if not trace:
        return vectors.sparkSession.createDataFrame([], schema)
    directions, variances, measured = principal_components(covariance_product(table, moments), width, min(components, width))
    scales = np.sqrt(variances)
    error = float(np.abs(measured / np.outer(scales, scales) - np.eye(len(scales))).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = moments.scaled(batch)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-12)
            deviation = pd.Series((apart * apart).sum(axis=1)).astype("Int64").where(fits)
            yield pd.DataFrame({"deviation": deviation, "whitened": list(moments.centred(batch) @ directions / scales)})

    share = F.element_at(F.lit((variances / trace).tolist()), F.col("component"))
    return (table.select("vec_id", project("vector").alias("p"))
            .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened")).withColumn("component", F.col("at") + 1)
            .select("vec_id", "component", F.lit(moments.n).cast("long").alias("n"), "deviation", "whitened",
                    share.alias("explained"), F.lit(error).alias("identity_error")))
