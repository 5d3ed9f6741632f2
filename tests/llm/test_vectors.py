"""Near-duplicate and whitened vectors against brute force."""

import numpy as np
import pytest

from reelscope.llm import jobs, similar_vectors, whitening

ODD = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, []), (1004, [0.0] * 6), (1005, [float("inf")] + [1.0] * 5)]


def components(links, size):
    label = np.arange(size)
    for _ in range(size):
        before = label.copy()
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if (before == label).all():
            break
    return label


@pytest.mark.parametrize("part_vectors", [2048, 16])
def test_near_vectors_match_brute_force(spark, monkeypatch, part_vectors):
    monkeypatch.setattr(similar_vectors, "PART_VECTORS", part_vectors)
    numbers = np.random.default_rng(4)
    vectors = numbers.normal(size=(400, 24))
    vectors[100:200] = vectors[7] + numbers.normal(size=(100, 24)) * 0.2  # A dense group of different vectors
    vectors[200:230] = vectors[8]  # Copies
    vectors[230:260] = vectors[9] * 3 + numbers.normal(size=(30, 24)) * 0.1
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + ODD + [(None, vectors[0].tolist()), (8, vectors[8].tolist()), (2000, [1.0] * 5), (2001, [2.0] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as n_links", "2 as key", "3 as cap")
    found = {r.vec_id: r for r in similar_vectors.near_vectors(frame, 0.95).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    expected = components(np.argwhere(near), len(vectors))
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.98 * near.sum()
    assert [found[i].component_id for i in range(len(vectors))] == expected.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert [(found[i].n_links, found[i].component_id) for i, _ in ODD] == [(0, i) for i, _ in ODD]
    assert (found[2000].n_links, found[2001].component_id) == (1, 2000)
    assert None not in found


def test_pairs_just_similar_enough_share_a_cap():
    filters = similar_vectors.CapFilters(32, 1 << 12, 0.95)
    numbers = np.random.default_rng(6)
    one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in numbers.normal(size=(2, 1000, 32)))
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.95 * one + np.sqrt(1 - 0.95 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    held = [set(zip(*map(np.ndarray.tolist, filters.caps(side)))) for side in (one, other)]
    assert len({row for row, _ in held[0] & held[1]}) > 970


def test_no_vectors_have_no_neighbours_and_no_components(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert similar_vectors.near_vectors(empty, 0.95).count() == 0
    for rows in ([], [(1, None)], [(1, []), (2, [3, None])], [(1, [5, 6]), (2, [5, 6])]):
        frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
        assert whitening.whiten(frame, 3).count() == 0


def test_whitened_vectors_match_the_covariance(spark):
    numbers = np.random.default_rng(9)
    vectors = np.floor(numbers.normal(size=(300, 20)) * np.linspace(1000, 30, 20) @ np.linalg.qr(numbers.normal(size=(20, 20)))[0]).astype(int) + 10 ** 6
    vectors[:, 3] = vectors[:, 4]  # A direction without variance
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, 2]), (902, [None] * 20), (903, [2 ** 50] * 20)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "0 as component", "0 as at", "0 as p")
    found = whitening.whiten(frame, 8).orderBy("vec_id", "component").collect()
    assert len(found) == 300 * 8 and found[0].n == 300 and found[0].identity_error < 1e-9
    apart = 300 * vectors - vectors.sum(axis=0)
    assert [r.deviation for r in found[::8]] == (apart ** 2).sum(axis=1).tolist()
    variances, directions = np.linalg.eigh(apart.T / 300 @ (apart / 300) / 300)
    variances, directions = variances[::-1][:8], directions[:, ::-1][:, :8]
    whitened = np.array([r.whitened for r in found]).reshape(300, 8)
    expected = apart / 300 @ directions / np.sqrt(variances)
    assert np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max() < 1e-8
    assert np.allclose([r.explained for r in found[:8]], variances / np.trace(apart.T / 300 @ (apart / 300) / 300), rtol=1e-10)


def test_components_end_where_variance_does(spark):
    rows = [(i, [i, 2 * i, 7]) for i in range(10)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 3).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, 1) for i in range(10)]
    assert np.allclose([abs(r.whitened) for r in found], np.abs(np.arange(10) - 4.5) / np.std(np.arange(10)))


def test_embedding_jobs_cover_the_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    ids = {r.vec_id for r in spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id").collect()}
    near = jobs.near_embeddings(spark, base)
    assert near.columns == ["vec_id", "n_links", "component_id", "kept"] and {r.vec_id for r in near.collect()} == ids
    white = jobs.whitened_embeddings(spark, base)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 32 * len(ids)
