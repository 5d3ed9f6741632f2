"""CSV readers (RFC 4180 quoting), the one-column values table and SQL over named views."""

import os

from reelscope.plans import titles
from reelscope.sources.csv import read_csv_inferred, read_csv_typed
from reelscope.sources.tables import sql_over_views, values_table

CSV_TEXT = 'userId,name,note\n1,"a, b",plain\n2,"say ""hi"", ok",\n3,,"x"\n'


def _write(scratch):
    path = os.path.join(scratch, "users.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    return path


def test_csv_readers_follow_rfc4180(spark, scratch):
    path = _write(scratch)
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["userId"] == "int"
    rows = {r.userId: (r.name, r.note) for r in inferred.collect()}
    assert rows == {1: ("a, b", "plain"), 2: ('say "hi", ok', None), 3: (None, "x")}
    typed = read_csv_typed(spark, path, "userId long, name string, note string")
    assert dict(typed.dtypes)["userId"] == "bigint"
    assert {r.userId: r.name for r in typed.collect()} == {1: "a, b", 2: 'say "hi", ok', 3: None}


def test_values_table_and_sql_views(spark):
    # Invented names, made up for the test.
    names = values_table(spark, ["Ann Lee", "Bo Park", "Cy Rowe"])
    assert names.columns == ["value"] and names.count() == 3
    shelves = spark.createDataFrame([("north", 3), ("south", 5), ("north", 4)], "room string, books int")
    rooms = spark.createDataFrame([("north", 1), ("south", 2)], "room string, floor int")
    books = sql_over_views(spark, "SELECT floor, sum(books) AS n FROM shelves NATURAL JOIN rooms GROUP BY floor",
                           shelves=shelves, rooms=rooms)
    assert {tuple(r) for r in books.collect()} == {(1, 7), (2, 5)}


def test_reports_read_csv_tables_like_parquet(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    for name in ("movies", "ratings"):
        spark.read.parquet(f"{base}/{name}.parquet").write.options(header=True, escape='"').csv(f"{scratch}/{name}.csv")
    expected = titles.title_rating_stats(spark, base).collect()
    assert expected and titles.title_rating_stats(spark, scratch).collect() == expected
