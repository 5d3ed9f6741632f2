"""Physical plans: work stays in the JVM, filters and columns reach the scan,
and ratings are reduced before they meet the catalog."""

import os

from reelscope.plans import genres, titles, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_reports(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for df in [titles.title_rating_stats(spark, base), genres.genre_rating_stats(spark, base),
               users.user_rating_stats(spark, base), users.user_tag_strings(spark, base)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ratings_reduced_before_join_and_pruned(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = titles.title_rating_stats(spark, base)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join Inner")
    assert join_at >= 0 and "Aggregate [movieId" in text[join_at:]
    physical = _plan(df)
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in physical


def test_ratings_reduced_before_every_catalog_join(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    cases = [(genres.genre_rating_stats(spark, base), "movieId"),
             (users.user_rating_stats(spark, base), "userId"),
             (titles.release_lag_counts(spark, base), "movieId")]
    for df, key in cases:
        text = df._jdf.queryExecution().optimizedPlan().toString()
        join_at = text.find("Join Inner")
        assert join_at >= 0 and f"Aggregate [{key}" in text[join_at:], key
