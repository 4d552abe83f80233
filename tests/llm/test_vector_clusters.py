"""Bit-plane distances and clusters equal plain integer arithmetic."""

import math
from hashlib import sha256

import numpy as np

from stationpulse.llm import vector_clusters as vc

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, clusters=8, rounds=10):
    """Clusters by Python integers: ``vec_id`` with cluster, distance, both inertias and centroid."""
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows}
    first = sorted(vectors, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [vectors[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [vectors[i] for i, (_, c) in found.items() if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    inertia = [sum(d for d, c in found.values() if c == k) for k in range(len(centroids))]
    return {(i, k, d, inertia[k], sum(inertia), sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in found.items()}


def clusters_of(spark, rows, **settings):
    found = vc.cluster_vectors(spark.createDataFrame(rows, SCHEMA), **settings)
    return [tuple(r) for r in found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256").collect()]


def test_planes_give_exact_products_and_sums():
    draw = np.random.default_rng(1)
    for bits in (2, 12, 28):
        top = 1 << (bits - 1)
        a, b = draw.integers(-top, top, (50, 64)), draw.integers(-top, top, (50, 64))
        planes = vc.pack_planes(a, bits)
        assert (vc.dot(planes, vc.pack_planes(b, bits)) == (a * b).sum(axis=1)).all()
        assert (vc.component_sums(planes) == a.sum(axis=0)).all()


def test_equals_plain_arithmetic(spark):
    draw = np.random.default_rng(2)
    middle = draw.normal(0, 1, (5, 64))
    rows = [(2**60 + i, (middle[i % 5] + draw.normal(0, 0.7, 64)).tolist(), "clash") for i in range(150)]
    rows += [(i, [0.5] * 64, None) for i in range(4)]  # equal vectors, so ties
    got = clusters_of(spark, rows)
    assert len(got) == len(rows)
    assert set(got) == plain_clusters(rows)


def test_unusable_vectors_are_left_out_and_few_vectors_are_enough(spark):
    good = [(1, [0.1] * 64, None), (2, [-3.0] * 64, None)]
    bad = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] + [1.0] * 63, [1e30] + [1.0] * 63]
    rows = good + [(10 + i, v, None) for i, v in enumerate(bad)]
    assert set(clusters_of(spark, rows)) == plain_clusters(good)
    assert clusters_of(spark, rows[2:]) == []
    assert clusters_of(spark, []) == []


def test_repeated_rows_and_rows_without_an_id_count_each(spark):
    rows = [(None, [1.0] * 64, None), (2**60 + 1, [0.0] * 64, None), (5, [2.0] * 64, None), (5, [2.0] * 64, None)]
    got = clusters_of(spark, rows, clusters=2)
    assert sorted((r[0] or 0) for r in got) == [0, 5, 5, 2**60 + 1]
    assert len({r[4] for r in got}) == 1
