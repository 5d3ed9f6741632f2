"""Links, components and nearest vectors against brute force."""

import numpy as np
import pytest

from reelscope.llm import simhash, top_k
from reelscope.llm.components import connected_components


def components(links):
    label = {i: i for link in links for i in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (250, 300)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame([*links, (None, 3)], "id long, to long")).collect()}
    expected = components(links)
    assert found == {i: c for i, c in expected.items() if i != c}
    assert connected_components(spark.createDataFrame([], "id long, to long")).count() == 0


@pytest.mark.parametrize("shard_codes", [20_000, 1])
def test_near_links_connect_all_codes_within_the_radius(spark, monkeypatch, shard_codes):
    monkeypatch.setattr(simhash, "SHARD_CODES", shard_codes)
    numbers = np.random.default_rng(5)
    centres = numbers.integers(-2**63, 2**63, 60)
    codes = {int(c) for c in centres}
    for centre in centres[:20]:
        for _ in range(60):
            bits = numbers.choice(64, numbers.integers(1, 7), replace=False)
            codes.add(int(np.int64(centre) ^ np.bitwise_xor.reduce(np.int64(1) << bits.astype(np.int64))))
    codes = np.array(sorted(codes))
    near = np.bitwise_count((codes[:, None] ^ codes).view(np.uint64)) <= 4
    expected = components([(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    rows = spark.createDataFrame(enumerate(codes.tolist()), "id long, code long")
    found = components([(r.id, r.to) for r in simhash.near_links(rows, 4).collect()])
    assert {i: found.get(i, i) for i in expected} == expected


def test_a_shard_of_many_edited_copies_stays_connected():
    numbers = np.random.default_rng(8)
    for _ in range(10):
        codes = numbers.permutation(np.unique(numbers.integers(0, 1 << 20, 500))).astype(np.uint64)
        near = np.bitwise_count(codes[:, None] ^ codes) <= 4
        expected = components([(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
        assert simhash.smallest_linked(codes, 4).tolist() == [expected[i] for i in range(len(codes))]


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 100)
    numbers = np.random.default_rng(2)
    vectors = numbers.normal(size=(400, 8)).round(1)
    vectors[50:90] = vectors[50]  # Ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, []), (None, [1.0] * 8), (3, vectors[3].tolist())]
    frame = top_k.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1024)
    found = {}
    for r in top_k.top_k(frame.where("vec_id % 50 = 0"), frame, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        assert found[query] == [(i, scores[i]) for i in best]


def test_repeated_rows_take_one_place_of_the_best(spark):
    rows = [(0, [1.0, 0.0])] + [(i, [1.0 + i, 0.0]) for i in range(1, 9)] + [(8, [9.0, 0.0])] * 9 + [(7, [8.0, 0.0])]
    frame = top_k.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1)
    found = top_k.top_k(frame.where("vec_id = 0"), frame, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(8, 9), (7, 8), (6, 7), (5, 6), (4, 5)]
