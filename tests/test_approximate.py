"""Approximate and sampled jobs stay within their stated error bounds (checked by brute force)."""

import math
import os

import duckdb
import numpy as np
import pytest

from reelscope.plans import quality, timeline, titles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _duck(base, sql):
    con = duckdb.connect()
    for t in ["movies", "ratings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_median_rank_within_one_percent(spark, base):
    got = {r.title: r for r in titles.approx_title_rating_median(spark, base).collect()}
    exact = {r.title: r for r in titles.title_rating_stats(spark, base).collect()}
    assert set(got) == set(exact)
    rows = _duck(base, r"""
        SELECT CASE WHEN regexp_extract(m.title, '^(.*?)\s*\((\d{4})\)\s*$', 1) = '' THEN m.title
                    ELSE regexp_extract(m.title, '^(.*?)\s*\((\d{4})\)\s*$', 1) END AS title,
               list(r.rating ORDER BY r.rating) FILTER (WHERE r.rating IS NOT NULL)
        FROM ratings r JOIN movies m ON r.movieId = m.movieId GROUP BY 1""")
    for title, values in rows:
        row = got[title]
        values = values or []
        assert row.rating_cnt == len(values) == exact[title].rating_cnt
        if not values:
            assert row.median_rating is None
            continue
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == row.median_rating]
        assert positions, title
        target = math.ceil(n / 2)
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1, title


def test_approx_distinct_raters_within_fifteen_percent(spark, base):
    approx = {(r.year, r.month): r.raters for r in timeline.approx_monthly_distinct_raters(spark, base).collect()}
    exact = {(r.year, r.month): r.raters for r in timeline.monthly_distinct_raters(spark, base).collect()}
    assert set(approx) == set(exact)
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.15 * value + 1, key


def test_sample_size(spark, base):
    n = spark.read.parquet(f"{base}/ratings.parquet").count()
    s = quality.ratings_sample(spark, base).count()
    assert abs(s - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_sampled_lag_histogram_bounds(spark, base):
    rows = titles.release_lag_sampled_histogram(spark, base).collect()
    lags = np.array([r.release_to_rating_year for r in titles.release_lag_rows(spark, base)
                     .where("release_to_rating_year >= 0").select("release_to_rating_year").collect()], dtype=float)
    n = len(lags)
    total = sum(r["count"] for r in rows)
    assert abs(total - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert lags.min() - 0.5 <= rows[0].lo and rows[-1].hi <= lags.max() + 0.5
    for r in rows:
        inside = np.sum((lags >= r.lo) & ((lags < r.hi) | ((r.bin == 49) & (lags <= r.hi))))
        assert r["count"] <= inside
