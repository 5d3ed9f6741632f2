"""Mixing sources to target weights that change over the training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Slices of each source in the training order.  Running totals are taken within
# a slice and over the slices' sums, so no task sorts a whole source.
SLICE_BITS = 12


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, source, size``: a hash of every text and its number of words, 0 for a null text."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def ramped_schedule(sources: DataFrame, weights: list[float], ramp: float) -> DataFrame:
    """A schedule in which the sources, in code point order with null last, weigh ``weights`` in turn.

    The weight of every other source falls linearly from ``1 + ramp`` to
    ``1 - ramp`` times its mean over the run; the others rise likewise.
    Returns ``source, knots``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    lean = F.when(F.col("place") % 2 == 0, F.lit(ramp)).otherwise(F.lit(-ramp))
    knot = lambda at, level: F.struct(F.lit(at).alias("at"), (F.col("weight") * level).alias("weight"))
    return (sources.select("source").distinct().withColumn("place", place).withColumn("weight", weight)
            .select("source", F.array(knot(0.0, 1 + lean), knot(1.0, 1 - lean)).alias("knots")))


def source_targets(sizes: DataFrame, schedule: DataFrame, max_passes: int) -> DataFrame:
    """One row per source: its size, its target and the integral of its weight schedule.

    ``schedule`` gives each source ``knots``: (at, weight) pairs in order of
    ``at``, from 0 to 1, with the weight linear in between.  Sources share the
    corpus's total size by the area under their weights.  A target stops at
    ``max_passes`` times the source's size; what is over goes to the others by
    weight.  Returns ``source, source_size, target, area, segments``.
    """
    segments = F.expr("""
        transform(slice(knots, 1, size(knots) - 1), (k, i) -> struct(
            k.at as at, k.weight as weight,
            (knots[i + 1].weight - k.weight) / (knots[i + 1].at - k.at) as slope,
            aggregate(sequence(0, i), 0D, (sum, j) -> if(j = i, sum, sum + areas[j])) as since,
            aggregate(sequence(0, i), 0D, (sum, j) -> sum + areas[j]) as until))""")
    areas = F.expr("""
        transform(slice(knots, 1, size(knots) - 1), (k, i) ->
            (knots[i + 1].at - k.at) * (knots[i + 1].weight + k.weight) / 2)""")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = schedule.withColumnRenamed("source", "planned")
    sources = (totals.join(plan, F.col("source").eqNullSafe(F.col("planned")))
               .withColumn("areas", areas).withColumn("segments", segments)
               .withColumns({"area": F.element_at("segments", -1)["until"],
                             "most": (F.col("source_size") * max_passes).cast("double")}))
    # Raise one common level of target per weight: sources reach their limits in the order of limit by weight.
    filling = Window.orderBy(F.col("most") / F.col("area"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("most").over(before), F.lit(0.0)) + F.col("most") / F.col("area") * F.sum("area").over(after)
    full = filled <= F.sum("source_size").over(everything)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0)))
             / F.sum(F.when(~F.col("full"), F.col("area"))).over(everything))
    return (sources.withColumn("full", full).withColumn("level", level)
            .select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("area")).alias("target"),
                    "area", "segments"))


def training_positions(sizes: DataFrame, targets: DataFrame, max_passes: int) -> DataFrame:
    """Place documents in the training run.

    ``sizes`` has ``doc_id, source, size``.  Each source's documents follow one
    another in an order fixed by a hash of ``doc_id``, again and again until
    the source's target is met; a document is taken if its middle lies before
    the target.  Its position, between 0 and 1, is the moment at which the
    source's cumulative demand reaches that middle: the inverse of the integral
    of the weight schedule.

    Returns the columns of ``sizes`` and ``source_size, target, taken,
    positions``, one row per row of ``sizes``, where ``taken`` counts words with repeats
    and ``positions`` has one entry per pass, so at most ``max_passes``.
    Documents without words are placed like others, and repeated rows one by one.
    """
    ordered = sizes.withColumn("turn", F.xxhash64("doc_id")).withColumn("part", F.shiftrightunsigned("turn", 64 - SLICE_BITS))
    parts = (ordered.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("part_start", F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")))
    starts = (parts.join(targets.withColumnRenamed("source", "mixed"), F.col("source").eqNullSafe(F.col("mixed"))).drop("mixed", "part_size")
              .withColumnsRenamed({"source": "part_source", "part": "part_no"}))
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("part_start") + F.col("within") - F.col("size") / 2
    middles = F.expr(f"filter(transform(sequence(0, {max_passes - 1}), n -> middle + n * source_size), m -> m < target)")
    # Demand d is reached where since + weight * x + slope * x^2 / 2 = d, with x counted from the segment's start.
    moments = F.expr("""
        transform(transform(middles, m -> m / target * area), d ->
            transform(slice(filter(segments, s -> s.until >= d), 1, 1), s -> s.at + coalesce(
                2 * (d - s.since) / nullif(s.weight + sqrt(greatest(0, s.weight * s.weight + 2 * s.slope * (d - s.since))), 0), 0))[0])""")
    return (ordered.withColumn("within", within)
            .join(starts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no")))
            .withColumn("middle", middle).withColumn("middles", middles)
            .select(*sizes.columns, "source_size", "target",
                    (F.size("middles") * F.col("size")).cast("long").alias("taken"), moments.alias("positions")))


def mix(docs: DataFrame, weights: list[float], max_passes: int, ramp: float = 0.5) -> DataFrame:
    """The training positions of ``docs`` under a ramped schedule of ``weights``."""
    sizes = document_sizes(docs)
    return training_positions(sizes, source_targets(sizes, ramped_schedule(docs, weights, ramp), max_passes), max_passes)
