"""Equal-width histograms as Spark jobs.

Values are first counted per distinct value (map-side combined); the range
comes from those counts, and the bin counts are summed per bin.  Every bin is
returned, empty ones with count 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import StorageLevel

from reelscope.functions.histogram import (bin_guess, bin_step_down, bin_step_up, edge_value,
                                           histogram_range)

HISTOGRAM_SCHEMA = "bin INT, lo DOUBLE, hi DOUBLE, count BIGINT"


def histogram(df: DataFrame, col: str, bins: int = 50, weight: str | None = None) -> DataFrame:
    """``bin, lo, hi, count`` of ``col``; with ``weight`` a bin sums the weights.

    NULL and NaN values are skipped.  The range is the values' min and max;
    a constant column spans v-0.5 to v+0.5 and no values span 0 to 1.

    The input's lineage runs once: the per-value counts are persisted while
    the range (two numbers) and then the bin counts (``bins`` rows) are read
    from them, and the cache is released before returning.  The result is a
    small table of exactly ``bins`` rows.
    """
    spark = df.sparkSession
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    values = (df.select(F.col(col).cast("double").alias("v"), w.alias("w"))
              .where(F.col("v").isNotNull() & ~F.isnan("v")))
    counts = values.groupBy("v").agg(F.sum("w").alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        extent = counts.agg(F.min("v").alias("vmin"), F.max("v").alias("vmax")).first()
        lo_value, hi_value = histogram_range(extent["vmin"], extent["vmax"])
        lo, hi, v = F.lit(lo_value), F.lit(hi_value), F.col("v")
        binned = (counts.withColumn("_g", bin_guess(v, lo, hi, bins))
                  .withColumn("_g", bin_step_down(v, F.col("_g"), lo, hi, bins))
                  .withColumn("_g", bin_step_up(v, F.col("_g"), lo, hi, bins))
                  .groupBy(F.col("_g").alias("bin")).agg(F.sum("w").alias("count"))
                  .collect())
    finally:
        counts.unpersist()
    found = {r["bin"]: r["count"] for r in binned}
    rows = [(i, edge_value(i, lo_value, hi_value, bins), edge_value(i + 1, lo_value, hi_value, bins),
             int(found.get(i, 0))) for i in range(bins)]
    return spark.createDataFrame(rows, HISTOGRAM_SCHEMA)


def weighted_histogram(df: DataFrame, col: str, weight: str, bins: int = 50) -> DataFrame:
    """Histogram of ``col`` where each row counts ``weight`` times."""
    return histogram(df, col, bins=bins, weight=weight)
