"""Reports over a few made-up ratings and tags, against results worked out by hand."""

import pytest

from reelscope.plans import curves, genres, timeline, titles, users
from reelscope.sources.tables import SCHEMAS

JAN, FEB = 1704067200, 1706745600  # The first seconds of January and February 2024, UTC.

TABLES = {
    "movies": [(1, "Kite (2001)", "Drama|Comedy"), (2, "Moss (2010)", "Drama"), (3, "Kite (2015)", None)],
    "ratings": [
        (10, 1, 4.0, JAN), (10, 1, 4.0, JAN), (10, 2, 1.0, JAN), (10, 9, 5.0, FEB),
        (11, 1, 2.0, FEB), (11, 2, None, FEB), (11, 2, 3.0, FEB - 1), (12, 3, 5.0, FEB),
    ],
    "tags": [(10, 1, "slow", JAN), (10, 1, "slow", JAN), (11, 1, "Slow", JAN), (11, 2, None, FEB), (12, 2, "", FEB)],
    "xy_points": [("p", 1, 0.0, 1.0), ("p", 2, 1.0, 1.0), ("p", 3, None, 4.0), ("q", 4, 2.0, None)],
    "xy_series": [("p", "flat", 1.0, 0.0, 2.0), ("q", "empty", None, None, None)],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def test_user_reports(spark, base):
    assert rows(users.user_monthly_rating_counts(spark, base), "userId", "year", "month", "count") == {
        (10, 2024, 1, 3), (10, 2024, 2, 1), (11, 2024, 1, 1), (11, 2024, 2, 2), (12, 2024, 2, 1)}
    # Movie means: 10/3 for the first, 2 for the second, 5 for the others.
    found = {r.userId: (r.avg_rating, r.movie_mean, r.rating_cnt) for r in users.user_rating_deviation(spark, base).collect()}
    assert found[10] == pytest.approx((14 / 4, (2 * 10 / 3 + 2 + 5) / 4, 4))
    assert found[11] == pytest.approx((5 / 2, (10 / 3 + 2) / 2, 2))
    assert found[12] == pytest.approx((5, 5, 1))


def test_tag_reports(spark, base):
    assert rows(users.movie_tag_counts(spark, base), "movieId", "tag_cnt", "user_cnt") == {(1, 3, 2), (2, 1, 2)}
    assert rows(users.tag_frequencies(spark, base), "tag", "count") == {("slow", 2), ("Slow", 1), ("", 1)}


def test_genre_reports(spark, base):
    stats = genres.user_genre_stats(spark, base).where("genre is not null")
    assert rows(stats, "userId", "genre", "avg_rating", "rating_cnt") == {
        (10, "Drama", 3.0, 3), (10, "Comedy", 4.0, 2), (11, "Drama", 2.5, 2), (11, "Comedy", 2.0, 1)}
    counts = {("Drama", 2024, 1, 4), ("Comedy", 2024, 1, 2), ("Drama", 2024, 2, 2), ("Comedy", 2024, 2, 1)}
    assert rows(genres.genre_monthly_counts(spark, base).where("genre is not null"), "genre", "year", "month", "count") == counts
    shares = genres.genre_share_by_month(spark, base).where("genre = 'Comedy'")
    assert {(r.month, r.month_ratings): r.share for r in shares.collect()} == pytest.approx({(1, 4): 1 / 2, (2, 3): 1 / 3})


def test_time_reports(spark, base):
    assert rows(timeline.monthly_average_rating(spark, base), "year", "month", "avg_rating", "rating_cnt") == {
        (2024, 1, 3.0, 4), (2024, 2, 4.0, 3)}
    assert rows(titles.title_rating_trend(spark, base), "title", "rating_year", "avg_rating", "rating_cnt") == {
        ("Kite", 2024, 3.75, 4), ("Moss", 2024, 2.0, 2)}


def test_point_reports(spark, base):
    # Y is constant, so the line is flat.
    assert rows(curves.xy_predictions(spark, base).where("series = 'p'"), "row_no", "prediction") == {(1, 1.0), (2, 1.0), (3, None)}
    assert rows(curves.xy_compare_to_truth(spark, base), "row_no", "prediction", "y_true") == {(1, 1.0, 1.0), (2, 1.0, 3.0)}
