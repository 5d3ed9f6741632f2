"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first())


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour that is larger than an id to that id's smallest neighbour."""
    both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
    least = both.groupBy("id").agg(F.min("to").alias("least")).select("id", F.least("id", "least").alias("least"))
    return (both.where("to > id").join(least, "id")
            .select(F.col("to").alias("id"), F.col("least").alias("to")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them."""
    least = links.groupBy("id").agg(F.min("to").alias("least"))
    moved = links.join(least, "id").where("to > least").select(F.col("to").alias("id"), F.col("least").alias("to"))
    return moved.unionByName(least.withColumnRenamed("least", "to")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id that has a smaller id in its component.

    ``links`` has long columns ``id`` and ``to``.  Links with a null end or
    from an id to itself connect nothing.  The component is named by its
    smallest id, which itself gets no row.

    Alternates two rewiring steps until every id points straight at the
    smallest id of its component; the number of turns grows with the logarithm
    of the longest chain.  Each turn reads the links of the last one from the
    shared folder, and only counts reach the driver.
    """
    links = saved(links.select(F.greatest("id", "to").alias("id"), F.least("id", "to").alias("to"))
                  .where("id > to").distinct())
    state = _state(links)
    while state[0]:
        links = saved(_smaller_to_smallest(_towards_smallest(links)))
        before, state = state, _state(links)
        if state == before:
            break
    return links.withColumnRenamed("to", "component_id")
