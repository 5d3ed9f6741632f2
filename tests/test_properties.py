"""Property tests: generated inputs against brute-force Python versions of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelscope.operators import catalog as cat
from reelscope.operators.histogram import histogram

# The title rules in Python's regex dialect: ASCII \s and \d, any character in
# the name, anchored at the absolute end of the text.
STRICT = re.compile(r"^(.*?)\s*\((\d{4})\)\Z", re.ASCII | re.DOTALL)
LENIENT = re.compile(r"^(.*?)\s*\((\d{4})\)\s*\Z", re.ASCII | re.DOTALL)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TITLE_PIECES = st.sampled_from(["Alpha", "Beta", " ", "  ", "\t", "(", ")", "1999", "2010", "(1995)",
                                "(2006-2007)", "é", "Ω", ",", "The", "\n", "19", "x(2001)"])


def _strict(title):
    m = STRICT.match(title)
    return (m.group(1), m.group(2)) if m else ("", "")


def _clean(title):
    lenient = LENIENT.match(title)
    name = lenient.group(1) if lenient else ""
    strict = STRICT.match(title)
    return (name if name != "" else title, strict.group(2) if strict else "")


@SETTINGS
@given(st.lists(st.lists(TITLE_PIECES, min_size=0, max_size=6).map("".join), min_size=1, max_size=60))
def test_title_rules_match_python_regex(spark, titles):
    rows = [(i, t, None) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "movieId long, title string, genres string")
    strict = {r.movieId: (r.title, r.year) for r in cat.split_title_year(df).collect()}
    clean = {r.movieId: (r.title, r.year) for r in cat.clean_titles(df).collect()}
    for i, t in enumerate(titles):
        assert strict[i] == _strict(t), repr(t)
        assert clean[i] == _clean(t), repr(t)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["A", "b", "", " C", "(no genres listed)"]),
                                               min_size=1, max_size=5).map("|".join)), min_size=1, max_size=40))
def test_genre_split_matches_str_split(spark, genres):
    df = spark.createDataFrame([(i, g) for i, g in enumerate(genres)], "movieId long, genres string")
    got = {r.movieId: r.genre for r in cat.genre_lists(df).collect()}
    rows = sorted((r.movieId, r.genre) for r in cat.explode_genres(df).select("movieId", "genre").collect())
    expected_rows = sorted((i, tok) for i, g in enumerate(genres) if g is not None for tok in g.split("|"))
    for i, g in enumerate(genres):
        assert got[i] == (None if g is None else g.split("|"))
    assert rows == expected_rows


def _bins_by_rule(values, bins=50):
    if not values:
        lo, hi = 0.0, 1.0
    elif min(values) == max(values):
        lo, hi = values[0] - 0.5, values[0] + 0.5
    else:
        lo, hi = float(min(values)), float(max(values))
    edges = [lo + (float(i) * (hi - lo)) / float(bins) for i in range(bins + 1)]
    counts = [0] * bins
    for v in values:
        inside = [i for i in range(bins) if edges[i] <= v and (v < edges[i + 1] or (i == bins - 1 and v <= hi))]
        assert len(inside) == 1
        counts[inside[0]] += 1
    return edges, counts


@SETTINGS
@given(st.lists(st.one_of(st.integers(-40, 40).map(float),
                          st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False)), min_size=0, max_size=80))
def test_histogram_matches_edge_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values] or [(None,)], "v double")
    rows = histogram(df, "v").collect()
    edges, counts = _bins_by_rule(values)
    assert [r["count"] for r in rows] == counts
    assert [r.lo for r in rows] == edges[:-1]
    assert [r.hi for r in rows] == edges[1:]


RATING_ROWS = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3),
                                 st.one_of(st.none(), st.sampled_from([0.5, 1.0, 3.5, 5.0, 10.0])),
                                 st.integers(0, 4)), min_size=1, max_size=60)


def _latest_by_rule(rows):
    out = {}
    for user, movie in {(u, m) for u, m, _r, _t in rows}:
        mine = [(r, t) for u, m, r, t in rows if (u, m) == (user, movie)]
        newest = max(t for _r, t in mine)
        values = [r for r, t in mine if t == newest and r is not None]
        out[(user, movie)] = (max(values) if values else None, newest)
    return out
