"""Clusters against a plain version on whole vectors."""

import hashlib
import math
import random

import pytest

from shoplake.llm import sharded_clusters


def plain(rows, size, k, rounds, seed):
    kept = [(key, [math.floor(1024 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda i: (far(v, centroids[i]), i))
    for _ in range(rounds):
        own = [nearest(v) for _, v in kept]
        for i in range(len(centroids)):
            group = [v for (_, v), j in zip(kept, own) if j == i]
            if group:
                centroids[i] = [sum(c) // len(group) for c in zip(*group)]
    return sorted((key, nearest(v), far(v, centroids[nearest(v)])) for key, v in kept), centroids


@pytest.mark.parametrize("width", [2, 3, 7])
def test_clusters_match_whole_vectors(spark, monkeypatch, width):
    monkeypatch.setattr(sharded_clusters, "ROWS", 50)
    own = random.Random(2)
    # made up for the test: points around six places, a group of copies, ties and vectors that do not fit
    rows = [(i, [own.gauss(i % 6, 0.7) * (-1) ** j for j in range(7)]) for i in range(300)]
    rows += [(300 + i, rows[4][1]) for i in range(120)] + [(500, [0.0] * 7), (501, [-0.0] * 7), (502, [3000.5, *[-3000.25] * 6])]
    rows += [(600, None), (601, []), (602, [1.0] * 6), (603, [None, *[1.0] * 6]), (604, [math.nan] * 7), (605, [math.inf] * 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    assigned, centroids = sharded_clusters.find_clusters(vectors, 7, 5, 4, 9, width)
    want, centres = plain(rows, 7, 5, 4, 9)
    assert sorted(map(tuple, assigned.collect())) == want
    assert centroids.tolist() == centres


def test_few_vectors_or_none(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.0, 1.0]), (3, None)], "vec_id long, embedding array<float>")
    assigned, centroids = sharded_clusters.find_clusters(vectors, size=2)
    assert len(centroids) == 2 and sorted(r.distance for r in assigned.collect()) == [0, 0]
    assert sharded_clusters.find_clusters(vectors.limit(0), size=2)[0].count() == 0
