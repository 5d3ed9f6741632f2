"""Groups of bounded size in which the members of a key meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import written


def meeting_groups(members: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Deal the members of each ``key`` to groups so that every two of them meet.

    A key with up to ``most`` rows is one group.  A larger one is cut into
    parts by a hash of ``member``, and every two parts form a group of about
    ``2 * most`` rows, so no key has to fit into one task.  Adds ``part`` and
    the parts of the group, ``low`` and ``high``.  Members of two parts meet in
    one group only; members of the same part belong together where ``low`` is
    ``high``.
    """
    # Written first, so that Spark knows how small this is before it plans the join.
    large = written(members.groupBy(key).agg(F.count("*").alias("rows")).where(F.col("rows") > most)
                    .select(key, F.ceil(F.col("rows") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    others = F.explode(F.sequence(F.lit(0), parts - 1))
    return (members.join(large, key, "left")
            .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int")).withColumn("other", others)
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))


def task_key(total: int, most: int, *columns: str) -> Column:
    """A hash of the columns that deals ``total`` rows to tasks of about ``most``."""
    return F.pmod(F.xxhash64(*columns), F.lit(max(1, total // most)))
