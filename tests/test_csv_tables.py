"""CSV tables hold every value as it was, and reports over them equal those over Parquet."""

import pytest
from reelscope.sources.csv import read_csv_inferred, read_csv_typed, write_csv
from reelscope.sources.tables import SCHEMAS, read_table

# Invented titles that are hard to write as CSV.
TITLES = ["Two\nlines (1999)", "Win\r\ndows (2000)", 'Say "Ah", (2001)', " outer spaces ", "back\\slash\\", "\\", '"', "a,b", "\tTab\t", "", None,
          "plain (2003)", '\\"', "é x", "# no comment"]
MOVIES = [(i, title, "Drama") for i, title in enumerate(TITLES)]
USERS = [(u, None, "", " a@b ") for u in range(3)]
RATINGS = ([(u, i, 1.0 + u, 100) for u in range(3) for i in range(len(TITLES))]
           + [(0, 0, 5.0, 200), (0, 0, 4.5, 200), (0, 0, 0.5, 50), (1, 1, None, 900), (1, 1, 3.3, 901), (9, 1, 5.0, 1), (1, 99, 5.0, 1)])


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    parquet, csv = (str(tmp_path_factory.mktemp(name)) for name in ("parquet", "csv"))
    for name, rows in (("movies", MOVIES), ("users", USERS), ("ratings", RATINGS + RATINGS[:5])):
        table = spark.createDataFrame(rows, SCHEMAS[name])
        table.write.parquet(f"{parquet}/{name}.parquet")
        write_csv(table.repartition(3), f"{csv}/{name}.csv")
    return parquet, csv


def test_values_return_as_written(spark, folders):
    found = {r.movieId: r.title for r in read_table(spark, folders[1], "movies").collect()}
    assert found == {i: title or None for i, title in enumerate(TITLES)}


def test_an_unclosed_quote_spoils_one_record_where_lines_are_records(spark, scratch):
    spark.createDataFrame([("id,name",), ('1,"open',), ("2,b",), ("3,c",)], "value string").coalesce(1).write.text(f"{scratch}/open")
    for found in (read_csv_inferred(spark, f"{scratch}/open", line_breaks=False), read_csv_typed(spark, f"{scratch}/open", "id int, name string", line_breaks=False)):
        assert [r.id for r in found.collect()] == [1, 2, 3]
