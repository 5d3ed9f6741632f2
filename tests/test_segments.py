"""Taste segments of made-up users whose groups are known."""

import numpy as np

from reelscope.plans import users
from reelscope.sources.tables import SCHEMAS

GENRES = ["Drama", "Comedy", "War", "Noir|War"]


def write_tables(spark, folder, ratings):
    movies = [(i, f"Movie {i}", genre) for i, genre in enumerate(GENRES)] + [(9, "Unlabelled", None)]
    spark.createDataFrame(movies, SCHEMAS["movies"]).write.parquet(f"{folder}/movies.parquet")
    spark.createDataFrame(ratings, SCHEMAS["ratings"]).write.parquet(f"{folder}/ratings.parquet")


def test_few_distinct_profiles_have_segments_of_their_own(spark, scratch):
    # Users 0 and 3 rate the same genres in the same shares.
    write_tables(spark, scratch, [(0, 0, 1.0, 1), (0, 1, 1.0, 1), (1, 1, 1.0, 1), (2, 3, 1.0, 1), *((3, m, 1.0, i) for m in (0, 1) for i in range(3))])
    found = {r.userId: (r.segment, r.distance) for r in users.user_taste_segments(spark, scratch, f"{scratch}/out").collect()}
    assert all(distance == 0 for _, distance in found.values()) and found[0] == found[3] and len({s for s, _ in found.values()}) == 3


def test_no_ratings_give_no_segments(spark, scratch):
    write_tables(spark, scratch, [])
    assert users.user_taste_segments(spark, scratch, f"{scratch}/out").count() == 0
