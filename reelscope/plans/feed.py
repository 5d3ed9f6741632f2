"""Catalog feed jobs: typed parsing with quarantine, and the catalog upsert."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelscope.sources import feed, versioned
from reelscope.session import job_dir
from reelscope.sources.tables import read_table, table_path


def _parse(spark: SparkSession, base: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    out_dir = out_dir or job_dir(spark, "catalog_feed", table_path(base, "movie_lines"))
    parsed = feed.parse_catalog_lines(read_table(spark, base, "movie_lines"))
    return feed.write_parsed(parsed, out_dir)


def catalog_csv_typed(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Parse the delivered catalog lines with the declared schema.

    Writes the valid records as a typed table and malformed lines to a
    quarantine, both under ``out_dir``; returns the valid records.
    """
    records, _ = _parse(spark, base, out_dir)
    return records


def catalog_feed_merge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the newest valid feed record per movie into the catalog and write it.

    The merged catalog is a new version of the versioned table
    ``out_dir/catalog``, so a rerun after a stop gives the same table.
    """
    out_dir = out_dir or job_dir(spark, "catalog_feed", table_path(base, "movie_lines"))
    records, _ = _parse(spark, base, out_dir)
    merged = feed.merge_catalog(read_table(spark, base, "movies"), records)
    return versioned.append_version(spark, merged, os.path.join(out_dir, "catalog"))
