"""Top-k search and clustering of vectors against plain Python. All vectors are made up."""
import hashlib
import math
import random

import pytest

from linecraft.llm import clusters, nearest

NAN, INF = float("nan"), float("inf")


def made_up(n, width, seed, step=0.25):
    """Vectors on a coarse grid, so that many scores and distances are equal."""
    rng = random.Random(seed)
    return [(i, [step * rng.randint(-3, 3) for _ in range(width)]) for i in rng.sample(range(3 * n), n)]


def scaled(v):
    return [math.floor(256 * x) for x in v]


def brute_top(rows, is_query, k):
    out = []
    for q, v in rows:
        if is_query(q):
            found = sorted((-sum(a * b for a, b in zip(scaled(v), scaled(w))), i) for i, w in rows if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("width,block", [(1, 7), (3, 400), (24, 60)])
def test_top_k_matches_all_pairs(spark, monkeypatch, width, block):
    for name, value in dict(UNIT_QUERIES=20, UNIT_VECTORS=90, BLOCK_VECTORS=block, BLOCK_QUERIES=9).items():
        monkeypatch.setattr(nearest, name, value)
    rows = made_up(300, width, width)
    odd = [(1000, None), (2000, [NAN] * width), (3000, [None] * width), (None, [1.0] * width), (5000, [INF] * width)]
    df = spark.createDataFrame([(i, v, 1.0) for i, v in rows + odd + rows[:9]], "vec_id long, embedding array<float>, score double")
    got = nearest.nearest_vectors(df, df.vec_id % 5 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_top(rows, lambda i: i % 5 == 0, 5)


def test_reading_stops_before_the_end_of_the_lists():
    import numpy as np
    rows = np.arange(4000.0)[:, None] * [1, 0, 0, 0]
    block = nearest.SortedLists(rows, np.arange(4000))
    query = np.array([[2.0, 0, 0, 0]])
    depth = block.reading_depth(query, np.array([2 * 3990.0]))
    assert 9 < depth[0] < 40 and set(block.read(query[0], depth[0])) == set(range(4000 - depth[0], 4000))
    assert block.reading_depth(query, np.array([9000.0]))[0] == 0


def test_top_k_of_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"

    def search(rows):
        df = spark.createDataFrame(rows, schema)
        return [tuple(r) for r in nearest.nearest_vectors(df, df.vec_id >= 0).collect()]

    assert search([]) == [] and search([(1, [1.0])]) == []
    assert sorted(search([(1, [1.0, 2.0]), (2, [0.5]), (3, [])])) == [
        (1, 1, 2, 256 * 128), (1, 2, 3, 0), (2, 1, 1, 256 * 128), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]


def brute_clusters(rows, k, rounds, seed):
    vectors = [(i, scaled(v)) for i, v in rows]
    centroids = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[near(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centroids, members)]
    placed = {i: near(v) for i, v in vectors}
    inertia = lambda c: sum(d for d, n in placed.values() if c in (None, n))
    return {i: (n, d, inertia(n), inertia(None), centroids[n]) for i, (d, n) in placed.items()}


@pytest.mark.parametrize("n,width,k", [(400, 2, 12), (300, 16, 40), (5, 4, 40)])
def test_clusters_match_a_plain_loop(spark, n, width, k):
    rows = made_up(n, width, n)
    odd = [(9001, None), (9002, [1.0] * (width + 1)), (9003, [NAN] * width), (9004, [None] * width)]
    df = spark.createDataFrame([(v, i, 7) for i, v in rows + odd], "embedding array<float>, vec_id long, cluster int").repartition(4)
    got = clusters.cluster_vectors(df, k=k, width=width)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == brute_clusters(rows, k, 5, 2)


def test_no_vectors_to_cluster(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
