"""UTC calendar parts of epoch seconds, whatever the session time zone."""

from pyspark.sql import functions as F

from reelscope.operators.timeline import epoch_parts, monthly_counts


def test_month_boundaries_and_text(spark):
    rows = [(946684799,), (946684800,), (-1,), (0,), (1709251199,)]
    df = spark.createDataFrame(rows, "timestamp long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {r.timestamp: (r.datetime, r.year, r.month, r.day) for r in epoch_parts(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got[946684799] == ("1999-12-31 23:59:59", 1999, 12, 31)
    assert got[946684800] == ("2000-01-01 00:00:00", 2000, 1, 1)
    assert got[-1] == ("1969-12-31 23:59:59", 1969, 12, 31)
    assert got[0] == ("1970-01-01 00:00:00", 1970, 1, 1)
    assert got[1709251199] == ("2024-02-29 23:59:59", 2024, 2, 29)


def test_monthly_counts_labels(spark):
    df = spark.createDataFrame([(946684799,), (946684800,), (946684801,), (952000000,)], "timestamp long")
    got = [tuple(r) for r in monthly_counts(df).collect()]
    assert got == [(1999, 12, 1, "1999-12", 1999 + 11 / 12), (2000, 1, 2, "2000-1", 2000.0),
                   (2000, 3, 1, "2000-3", 2000 + 2 / 12)]
    assert monthly_counts(df).where(F.col("count") == 0).count() == 0
