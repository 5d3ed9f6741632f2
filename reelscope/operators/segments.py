"""Groups of alike rows: weighted k-means over shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A single start may end in a poor division.  So many are tried for a few turns, and the best is taken to its end.
STARTS, FIRST_TURNS, TURNS = 10, 15, 200


def shares(counts: DataFrame, key: str, label: str, labels: list[str]) -> DataFrame:
    """``key, weight, profile``: each key's sum of ``n`` and the share of every one of ``labels`` in it, in their order."""
    per_key = counts.groupBy(key).agg(F.sum("n").alias("weight"), F.map_from_entries(F.collect_list(F.struct(label, "n"))).alias("by_label"))
    cells = [F.coalesce(F.try_element_at("by_label", F.lit(name)), F.lit(0)) / F.col("weight") for name in labels]
    return per_key.select(key, "weight", F.array(*cells).alias("profile"))


def divide(profiles: DataFrame, k: int) -> DataFrame:
    """``profiles`` with ``segment``, one of ``k`` numbers from 0: rows of one segment have like profiles.

    Each row counts with its ``weight``.  With ``k`` or fewer distinct profiles,
    each has a segment of its own.
    """
    distinct = [row["profile"] for row in profiles.select("profile").distinct().limit(k + 1).collect()]
    if len(distinct) <= k:
        own = {tuple(profile): i for i, profile in enumerate(sorted(distinct))}
        numbers = profiles.sparkSession.createDataFrame([(list(p), i) for p, i in own.items()], "profile array<double>, segment int")
        return profiles.join(numbers, "profile").select(*profiles.columns, "segment")
    points = profiles.withColumn("point", array_to_vector("profile")).persist()
    try:
        start = KMeans(k=k, featuresCol="point", weightCol="weight", predictionCol="segment", maxIter=FIRST_TURNS, tol=1e-6)
        costs = [start.copy({start.seed: seed}).fit(points).summary.trainingCost for seed in range(STARTS)]
        best = start.copy({start.seed: costs.index(min(costs)), start.maxIter: TURNS}).fit(points)
    finally:
        points.unpersist()
    return best.transform(profiles.withColumn("point", array_to_vector("profile"))).drop("point")


def segment_centers(divided: DataFrame, width: int) -> DataFrame:
    """``segment, members, weight, center`` with the weighted mean of the members' profiles."""

    def mean(share: Column) -> Column:
        # Equal shares keep their exact value.
        return F.when(F.min(share) == F.max(share), F.min(share)).otherwise(F.sum(F.col("weight") * share) / F.sum("weight"))

    means = [mean(F.col("profile")[i]) for i in range(width)]
    return divided.groupBy("segment").agg(F.count("*").alias("members"), F.sum("weight").alias("weight"), F.array(*means).alias("center"))


def distances(divided: DataFrame, centers: DataFrame) -> DataFrame:
    """``divided`` with each row's Euclidean ``distance`` to the center of its segment."""
    squares = F.zip_with("profile", "center", lambda a, b: (a - b) * (a - b))
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return divided.join(centers.select("segment", "center"), "segment").select(*divided.columns, apart.alias("distance"))
