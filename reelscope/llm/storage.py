"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelscope.session import job_dir, shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder.

    Later reads take the files, so nothing is computed twice and a lost
    executor loses no work.  Spark removes the files with the last reference
    where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, whose size Spark knows when it plans a join."""
    path = job_dir(df.sparkSession, "corpus_tables")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
