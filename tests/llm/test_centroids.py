"""Clustering against a version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from staybook.llm.centroids import clustered, nearest

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def all_distances(vectors, centroids):
    return ((vectors[:, None] - centroids[None]) ** 2).sum(2)


def plain(ids, vectors, clusters, rounds, seed):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:clusters]]
    for _ in range(rounds):
        owner = all_distances(vectors, centroids).argmin(1)
        centroids = np.array([
            vectors[owner == c].sum(0) // (owner == c).sum() if (owner == c).any() else centroids[c]
            for c in range(len(centroids))])
    distance = all_distances(vectors, centroids)
    return dict(zip(ids, zip(distance.argmin(1).tolist(), distance.min(1).tolist()))), centroids


@pytest.mark.parametrize("spread", [2, 50, 100_000])
def test_nearest_with_ties(spread):
    rng = np.random.default_rng(spread)
    for width, count in [(1, 1), (1, 6), (3, 9), (64, 8)]:
        vectors = rng.integers(-spread, spread + 1, (400, width))
        centroids = rng.integers(-spread, spread + 1, (count, width))
        owner, distance = nearest(vectors, centroids)
        table = all_distances(vectors, centroids)
        assert (owner == table.argmin(1)).all() and (distance == table.min(1)).all()


def test_matches_plain_clustering(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 6)) + rng.integers(0, 4, (500, 1)) * 3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [None] * 6, "x"),
           (904, [float("inf")] * 6, "x"), (905, [1e300] * 6, "x"), (906, [], "x")]
    got, centroids = clustered(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), width=6, clusters=4)
    want, means = plain(list(range(500)), np.floor(vectors * 1024).astype(int), 4, 10, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.collect()} == want
    assert (centroids == means).all()


def test_few_and_repeated_vectors(spark):
    rows = [(1, [0.0, 0.0], None), (1, [0.0, 0.0], None), (None, [1.0, 0.0], None)]
    got, centroids = clustered(spark.createDataFrame(rows, SCHEMA), width=2)
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in got.collect()) == [
        ("1", 0, 0), ("1", 0, 0), ("None", 2, 0)]
    nothing, centroids = clustered(spark.createDataFrame([], SCHEMA), width=2)
    assert nothing.collect() == [] and len(centroids) == 0
