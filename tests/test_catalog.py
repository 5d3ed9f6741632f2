"""Title, year and genre handling on hand-written catalog rows."""

import pytest

from reelscope.operators import catalog as cat

# (input title, strict title, clean title, year)
TITLE_CASES = [
    ("Alpha (1995)", "Alpha", "Alpha", "1995"),
    ("Beta (2001) ", "", "Beta", ""),
    ("Gamma", "", "Gamma", ""),
    ("Delta (Le Delta) (1999)", "Delta (Le Delta)", "Delta (Le Delta)", "1999"),
    ("Eps (2006-2007)", "", "Eps (2006-2007)", ""),
    ("(1984)", "", "(1984)", "1984"),
    ("Zeta(2010)", "Zeta", "Zeta", "2010"),
    ("Eta (1990) (1991)", "Eta (1990)", "Eta (1990)", "1991"),
    ("  Lead (2000)", "  Lead", "  Lead", "2000"),
    ("Москва (1975)", "Москва", "Москва", "1975"),
    (None, None, None, None),
]


@pytest.fixture()
def movies(spark):
    rows = [(i, t, "A|B") for i, (t, *_rest) in enumerate(TITLE_CASES)]
    return spark.createDataFrame(rows, "movieId long, title string, genres string")


def test_strict_split(movies):
    got = {r.movieId: (r.title, r.year) for r in cat.split_title_year(movies).collect()}
    for i, (title, strict, _clean, year) in enumerate(TITLE_CASES):
        assert got[i] == (strict, year), title


def test_clean_titles(movies):
    got = {r.movieId: (r.title, r.year) for r in cat.clean_titles(movies).collect()}
    for i, (_t, _strict, clean, year) in enumerate(TITLE_CASES):
        assert got[i] == (clean, year), _t


def test_genre_lists_keep_empty_tokens(spark):
    rows = [(1, "A||B"), (2, "A|"), (3, ""), (4, "(no genres listed)"), (5, None), (6, "Drama|drama")]
    df = spark.createDataFrame(rows, "movieId long, genres string")
    got = {r.movieId: r.genre for r in cat.genre_lists(df).collect()}
    assert got == {1: ["A", "", "B"], 2: ["A", ""], 3: [""], 4: ["(no genres listed)"], 5: None,
                   6: ["Drama", "drama"]}
    exploded = sorted((r.movieId, r.genre) for r in cat.explode_genres(df).collect())
    assert (5, None) not in exploded and exploded.count((1, "")) == 1 and len(exploded) == 9


def test_genre_flags(spark):
    rows = [(1, "Year (1999)", "Drama|Year"), (2, "X (2000)", "(no genres listed)"), (3, "Z", None),
            (4, "Q (2001)", "drama")]
    movies = spark.createDataFrame(rows, "movieId long, title string, genres string")
    vocab = cat.genre_vocabulary(movies)
    flagged = cat.genre_flags(cat.genre_lists(cat.split_title_year(movies)), vocab)
    cols = flagged.columns
    assert "(no genres listed)" not in cols
    assert cols[:3] == ["movieId", "title", "year"]
    assert "Year #2" in cols and "Drama" in cols and "drama #2" in cols
    by_id = {r.movieId: r.asDict() for r in flagged.collect()}
    assert by_id[1]["Drama"] is True and by_id[1]["Year #2"] is True and by_id[1]["drama #2"] is False
    assert by_id[3]["Drama"] is None
    assert by_id[2]["Drama"] is False


def test_run_stamp_fixed_instant(spark):
    import datetime as dt
    df = spark.createDataFrame([(1, "A", None)], "movieId long, title string, genres string")
    row = cat.stamp_run_time(df, dt.datetime(2024, 2, 29, 23, 5, tzinfo=dt.timezone.utc)).first()
    assert (row.run_year, row.run_month, row.run_day, row.run_hour) == (2024, 2, 29, 23)
    assert row.genres is None
