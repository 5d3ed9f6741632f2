"""The raw catalog feed: delivered CSV files held as one row per text line.

``parse_catalog_lines`` turns ``file, line_no, line`` rows into typed catalog
records with a quarantine for malformed lines; ``merge_catalog`` upserts the
newest record per movie into the catalog.  Parsing is pure column
expressions (regular expressions run inside whole-stage codegen), so it
scales with the number of lines and needs no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.sources import versioned

# One RFC 4180 field: wholly quoted (a doubled quote stands for one quote) or
# unquoted without commas or quotes.  Possessive quantifiers keep the Java
# regex engine iterative on long fields.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
PLAIN_FIELD = r'[^,"]*+'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
# A record of exactly three fields, anchored to the whole line.
THREE_FIELDS = f"^({FIELD}),({FIELD}),({FIELD})\\z"
# A decimal integer (after trimming spaces) for the movie id.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
BYTE_ORDER_MARK = "﻿"

RECORD_COLUMNS = ["file", "line_no", "movieId", "title", "genres"]


def _field_value(field: Column) -> Column:
    """Unquote a field: strip enclosing quotes, undouble quotes; empty gives NULL."""
    inner = F.regexp_replace(F.expr("substring(_f, 2, length(_f) - 2)"), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def clean_lines(lines: DataFrame) -> DataFrame:
    """One copy per (file, line_no), one trailing CR removed, BOM dropped from line 1.

    Files delivered twice repeat every (file, line_no) with the same text,
    so one copy of each key is kept.
    """
    unique = lines.dropDuplicates(["file", "line_no"])
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")).otherwise(text)
    return unique.withColumn("text", text)


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Every non-header, non-blank line with its parsed fields and ``reason``.

    ``reason`` is NULL for a valid record, 'malformed' when the line is not
    exactly three RFC 4180 fields, and 'bad_movie_id' when the first field is
    not a 64-bit decimal integer.  Header (line 1) and blank lines are dropped.
    """
    body = clean_lines(lines).where((F.col("line_no") != 1) & (F.col("text") != ""))
    matched = body.withColumn("_ok", F.col("text").rlike(THREE_FIELDS))
    fields = {}
    for i, name in enumerate(["_id", "title", "genres"], start=1):
        raw = F.regexp_extract(F.col("text"), THREE_FIELDS, i)
        fields[name] = F.when(F.col("_ok"), raw)
    parsed = matched.withColumns(fields)
    for name in ["_id", "title", "genres"]:
        parsed = parsed.withColumn("_f", F.col(name)).withColumn(name, _field_value(F.col("_f")))
    id_text = F.trim(F.col("_id"))
    movie_id = F.when(id_text.rlike(DECIMAL_INTEGER), id_text.try_cast("long"))
    parsed = parsed.withColumn("movieId", movie_id)
    reason = (F.when(~F.col("_ok"), F.lit("malformed"))
              .when(F.col("movieId").isNull(), F.lit("bad_movie_id")))
    return parsed.select("file", "line_no", "line", "movieId", "title", "genres", reason.alias("reason"))


def write_parsed(parsed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid records and the quarantine (file, line_no, raw line, reason).

    Both are written in one pass as a version of the table at ``out_dir``, so
    the lines are parsed once and a rerun after a stop gives the same rows.
    Returns both read back.
    """
    records, quarantine = versioned.append_checked(parsed, out_dir)
    return records.select(*RECORD_COLUMNS), quarantine.select("file", "line_no", "line", "reason")


def newest_records(records: DataFrame) -> DataFrame:
    """The newest record per movieId: greatest file name (as text), then line_no."""
    newest = records.groupBy("movieId").agg(
        F.max_by(F.struct("title", "genres"), F.struct("file", "line_no")).alias("_r"))
    return newest.select("movieId", F.col("_r.title").alias("title"), F.col("_r.genres").alias("genres"))


def merge_catalog(movies: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert: a movie with a feed record takes the newest record's title and genres.

    Feed values replace catalog values as they are, NULLs included; movies
    without a record keep theirs; new ids are added.  Applying the same feed
    again changes nothing.
    """
    feed = newest_records(records).withColumn("_fed", F.lit(True))
    joined = movies.select("movieId", "title", "genres").alias("m") \
        .join(feed.alias("f"), "movieId", "full_outer")
    fed = F.col("_fed").isNotNull()
    return joined.select(
        "movieId",
        F.when(fed, F.col("f.title")).otherwise(F.col("m.title")).alias("title"),
        F.when(fed, F.col("f.genres")).otherwise(F.col("m.genres")).alias("genres"))
