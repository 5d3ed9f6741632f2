"""Named tables and their declared schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet`` or CSV dataset
``<base>/<name>.csv``.  Readers return lazy DataFrames, so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.sources.csv import read_csv_typed

# Declared column types of the project's tables.
SCHEMAS = {
    "movies": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "users": T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("foreName", T.StringType()),
        T.StructField("surName", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "tags": T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "movie_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "xy_points": T.StructType([
        T.StructField("series", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("X", T.DoubleType()),
        T.StructField("Y", T.DoubleType()),
    ]),
    "xy_series": T.StructType([
        T.StructField("series", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("a0", T.DoubleType()),
        T.StructField("a1", T.DoubleType()),
        T.StructField("a2", T.DoubleType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared column types.

    The table is ``<name>.parquet`` or, where there is none, ``<name>.csv``
    with a header row and the declared columns in their order.  Columns are
    cast to the declared types (a no-op when the files already carry them), so
    every operator sees one schema whatever wrote the files.
    """
    schema = SCHEMAS.get(name)
    try:
        df = spark.read.parquet(table_path(base, name))
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_csv_typed(spark, f"{base.rstrip('/')}/{name}.csv", schema)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def values_table(spark: SparkSession, values: list[str]) -> DataFrame:
    """A one-column table ``value STRING`` from a short list of strings."""
    return spark.createDataFrame([(v,) for v in values], "value string")


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
