"""CSV readers.

Both readers follow RFC 4180 quoting (a doubled quote inside a quoted field
is one quote), unlike Spark's default backslash escape, which misreads such
fields and can shift columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RFC4180_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# Writes every value as it is, with its spaces at either end.
LOSSLESS_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
                          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_inferred(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header row, inferring column types from the data.

    Inference costs an extra pass over the files; prefer ``read_csv_typed``
    when the schema is known.  ``line_breaks`` is that of ``read_csv_typed``.
    """
    return spark.read.options(**RFC4180_OPTIONS, multiLine=line_breaks, inferSchema=True).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header row and a declared schema (no inference pass).

    Spark does not enforce non-nullable fields on file reads, so NULLs pass
    through whatever the schema says.

    With ``line_breaks``, quoted values may hold them, and one task reads each
    file, so keep files at some 100 MB.  Without, every line is a record: an
    unclosed quote then spoils its own record and not those after it.
    """
    return spark.read.options(**RFC4180_OPTIONS, multiLine=line_breaks).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files that ``read_csv_typed`` reads back.

    Every value returns as it was, but empty text returns as NULL.
    """
    df.write.options(**LOSSLESS_WRITE_OPTIONS).csv(path)
