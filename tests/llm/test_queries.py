"""Corpus queries whose results are fixed, against SQL-free plain versions over the stored tables."""
import math

from linecraft.llm import queries


def test_nearest_neighbours_and_clusters_of_stored_vectors(spark, small_tables):
    rows = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()}
    want = []
    for q in (i for i in rows if i % 50 == 0):
        near = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(near)]
    assert sorted(tuple(r) for r in queries.nearest_neighbours(spark, small_tables).collect()) == sorted(want)
    placed = queries.vector_clusters(spark, small_tables)
    assert placed.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    found = placed.collect()
    assert {r.vec_id for r in found} == set(rows) and {r.inertia for r in found} == {sum(r.distance for r in found)}
