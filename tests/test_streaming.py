"""Streaming jobs resume after a stop without losing or double counting rows."""

import os
import time

from reelscope.streaming import ratings as rs

SCHEMA = "userId long, movieId long, rating double, timestamp long"


def _drop(spark, landing, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))


def _stream(spark, landing):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def test_ingest_and_counts_resume(spark, scratch):
    landing = os.path.join(scratch, "landing")
    batch1 = [(1, 1, 4.0, 946684799), (1, 1, 4.0, 946684799), (2, 2, None, 946684800)]
    batch2 = [(3, 1, 5.0, 946684800), (1, 1, 4.0, 946684799), (4, 2, 3.0, 915148800 - 86400 * 400)]
    _drop(spark, landing, "part1", batch1)
    ingest_dir, counts_dir, dedup_dir = (os.path.join(scratch, n) for n in ("ingest", "counts", "dedup"))
    rs.start_ingest(_stream(spark, landing), ingest_dir)
    rs.start_monthly_counts(_stream(spark, landing), counts_dir)
    rs.start_dedup(_stream(spark, landing), dedup_dir)
    _drop(spark, landing, "part2", batch2)
    # Restart: each query resumes from its checkpoint and reads only the new file.
    rs.start_ingest(_stream(spark, landing), ingest_dir)
    rs.start_monthly_counts(_stream(spark, landing), counts_dir)
    rs.start_dedup(_stream(spark, landing), dedup_dir)
    rs.start_ingest(_stream(spark, landing), ingest_dir)
    landed = sorted((tuple(r) for r in rs.read_landed(spark, ingest_dir).collect()), key=str)
    assert landed == sorted(batch1 + batch2, key=str)
    counts = sorted(tuple(r) for r in rs.read_result(spark, counts_dir, "year INT, month INT, count BIGINT").collect())
    assert counts == [(1997, 11, 1), (1999, 12, 3), (2000, 1, 2)]
    distinct = rs.read_landed(spark, dedup_dir).collect()
    assert len(distinct) == 4


def test_stream_jobs_rerun_to_the_same_tables(spark, data_root, scratch):
    from reelscope.plans import streams

    base = os.path.join(data_root, "sf0.001")
    ratings = spark.read.parquet(os.path.join(base, "ratings.parquet"))
    for job, expected in [(streams.ratings_stream_ingest, ratings.count()),
                          (streams.ratings_stream_dedup, ratings.distinct().count())]:
        out_dir = os.path.join(scratch, job.__name__)
        assert job(spark, base, out_dir=out_dir).count() == expected
        # A second run resumes from the checkpoint, finds no new input and adds nothing.
        assert job(spark, base, out_dir=out_dir).count() == expected
    for job in (streams.streaming_monthly_rating_counts, streams.streaming_title_rating_stats,
                streams.streaming_genre_monthly_counts):
        out_dir = os.path.join(scratch, job.__name__)
        first = sorted((tuple(r) for r in job(spark, base, out_dir=out_dir).collect()), key=str)
        again = sorted((tuple(r) for r in job(spark, base, out_dir=out_dir).collect()), key=str)
        assert first == again and first


def test_old_files_and_late_repeats(spark, scratch):
    """A file dated long before the others is still read, and a repeat is dropped however late it comes."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def land(name, rows, age_days):
        spark.createDataFrame(rows, SCHEMA).toPandas().to_parquet(os.path.join(landing, name), index=False)
        moment = time.time() - age_days * 86400
        os.utime(os.path.join(landing, name), (moment, moment))

    def run():
        for start, out in ((rs.start_ingest, "all"), (rs.start_dedup, "distinct")):
            start(rs.read_ratings_stream(spark, landing), os.path.join(scratch, out))

    first, second = [(1, 1, 4.0, 946684799), (2, 2, None, 946684800)], [(2, 2, None, 946684800), (3, 1, 5.0, 1700000000)]
    land("new.parquet", first, 0)
    run()
    land("old.parquet", second, 400)
    run()
    assert rs.read_landed(spark, os.path.join(scratch, "all")).count() == 4
    assert {tuple(r) for r in rs.read_landed(spark, os.path.join(scratch, "distinct")).collect()} == {*first, *second}
    assert rs.read_landed(spark, os.path.join(scratch, "distinct")).count() == 3
