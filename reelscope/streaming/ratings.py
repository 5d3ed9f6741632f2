"""Ratings as a stream: exactly-once landing, de-duplication and live aggregates.

Every query keeps its progress in a checkpoint folder under its output
folder.  A restart with the same folders resumes from the last committed
micro-batch: the file source replays the same input for an uncommitted
batch, and every sink here is idempotent per batch, so no row is lost or
counted twice.

* Landing uses Spark's file sink, whose metadata log makes each batch's
  files visible exactly once to readers of the folder.
* Aggregates run in ``complete`` mode; each batch's full result is written
  as version ``batch_id + 1`` of a versioned table (a replayed batch
  rewrites its own version).  Their state is one row per month or per
  movie, so no watermark is needed and late rows are always counted.
* De-duplication keeps no state.  Each batch is compared with the rows landed
  before it, of which it reads only the months that the batch touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.functions import dates
from reelscope.operators import aggregates as agg
from reelscope.operators import catalog as cat
from reelscope.sources import versioned
from reelscope.sources.tables import SCHEMAS

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
# Input read per micro-batch, and the age beyond which the file source would
# skip a file: by default a week behind the newest one, here never.
BATCH_BYTES = 1 << 30
OLDEST_FILE = "36500d"


def read_ratings_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of ratings rows from Parquet files at ``source``.

    ``source`` is a landing folder or a single Parquet dataset; files are
    taken oldest first, about ``batch_bytes`` per micro-batch, whatever their
    modification time.
    """
    parent, name = os.path.split(source.rstrip("/"))
    # A one-file glob lets the file source watch a single dataset path.
    pattern = f"{parent}/{name[:-1]}[{name[-1]}]"
    return (spark.readStream.schema(SCHEMAS["ratings"])
            .option("basePath", parent)
            .option("maxBytesPerTrigger", batch_bytes)
            .option("maxFileAge", OLDEST_FILE)
            .parquet(pattern))


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_ingest(stream: DataFrame, out_dir: str, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Append every row to the Parquet table ``out_dir/table``, exactly once."""
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
              .option("path", os.path.join(out_dir, "table")))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def start_dedup(stream: DataFrame, out_dir: str, available_now: bool = True,
                interval: str = "1 minute") -> StreamingQuery:
    """Land each distinct row once, however late a repeat arrives.

    Each batch writes its new rows as one version of a table partitioned by
    the month of ``timestamp``.  Repeats share their timestamp, so only the
    batch's months are read from earlier versions.  A replayed batch finds its
    own version complete and writes nothing.
    """
    table = os.path.join(out_dir, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        e = F.col("timestamp")
        new = batch.distinct().withColumn("month", dates.utc_year(e) * 12 + dates.utc_month(e))
        landed = versioned.read_all(batch.sparkSession, table, before=batch_id + 1)
        if landed is not None:
            months = [row.month for row in new.select("month").distinct().collect()]
            known = landed.where(F.col("month").isin(months)).alias("known")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in RATING_COLUMNS]
            new = new.alias("new").join(known, same, "left_anti")
        versioned.write_version(new, table, batch_id + 1, partition_by=["month"])

    writer = (stream.writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
              .foreachBatch(write))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def _versioned_sink(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, root, batch_id + 1)
    return write


def start_monthly_counts(stream: DataFrame, out_dir: str, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Keep ``year, month, count`` of all rows so far in a versioned table."""
    e = F.col("timestamp")
    counts = (stream.select(dates.utc_year(e).alias("year"), dates.utc_month(e).alias("month"))
              .groupBy("year", "month").count())
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
              .foreachBatch(_versioned_sink(os.path.join(out_dir, "table"))))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def start_title_stats(stream: DataFrame, movies: DataFrame, out_dir: str, available_now: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Keep per-title rating statistics of all rows so far in a versioned table.

    The stream keeps per-movie partial statistics as state (one row per
    movie); each batch joins that table to the fixed catalog's cleaned
    titles and combines per title.
    """
    partials = agg.rating_partials(stream, ["movieId"])
    titles = cat.clean_titles(movies).select("movieId", "title")
    table = os.path.join(out_dir, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        stats = agg.combine_partials(batch.join(titles, "movieId", "inner"), ["title"])
        versioned.write_version(stats.select("title", *agg.STAT_COLUMNS), table, batch_id + 1)

    writer = (partials.writeStream.outputMode("complete")
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
              .foreachBatch(write))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def start_genre_monthly_counts(stream: DataFrame, movies: DataFrame, out_dir: str,
                               available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep ``genre, year, month, count`` of all rows so far in a versioned table.

    The stream keeps a count per (movie, year, month) as state; each batch
    joins that table to the fixed catalog's genres and sums per genre.
    """
    e = F.col("timestamp")
    counts = (stream.select("movieId", dates.utc_year(e).alias("year"), dates.utc_month(e).alias("month"))
              .groupBy("movieId", "year", "month").count())
    genres = movies.select("movieId", "genres")
    table = os.path.join(out_dir, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        exploded = cat.explode_genres(batch.join(genres, "movieId", "inner"))
        summed = exploded.groupBy("genre", "year", "month").agg(F.sum("count").cast("long").alias("count"))
        versioned.write_version(summed, table, batch_id + 1)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
              .foreachBatch(write))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows a landing or de-duplicating query has committed."""
    batches = versioned.read_all(spark, os.path.join(out_dir, "table"))
    if batches is not None:
        return batches.select(RATING_COLUMNS)
    return spark.read.schema(SCHEMAS["ratings"]).parquet(os.path.join(out_dir, "table"))


def read_result(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest complete result of an aggregating query (empty before the first batch)."""
    latest = versioned.read_latest(spark, os.path.join(out_dir, "table"))
    return latest if latest is not None else spark.createDataFrame([], schema)
