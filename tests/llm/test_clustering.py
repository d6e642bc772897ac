"""k-means against a plain version with whole numbers, and the simplex bounds."""

import numpy as np
import pytest

from chairtime.llm import clustering


def _plain(vectors, centroids, rounds):
    centroids = [list(map(int, c)) for c in centroids]
    squared = lambda v, c: sum((int(a) - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((squared(v, c), n) for n, c in enumerate(centroids)) for v in vectors]
    for _ in range(rounds):
        own = [n for _, n in assign()]
        for n in set(own):
            members = [v for v, m in zip(vectors, own) if m == n]
            centroids[n] = [sum(int(v[i]) for v in members) // len(members) for i in range(len(members[0]))]
    return assign(), centroids


def test_clusters_match_a_plain_version(spark):
    rng = np.random.default_rng(9)
    vectors = np.concatenate([rng.integers(-300, 300, (12, 6))[rng.integers(0, 12, 500)] + rng.integers(-40, 40, (500, 6))])
    vectors[3] = vectors[0]  # two equal centroids, of which one stays empty
    vectors[100:300] = vectors[100]  # a vector that many rows share
    rows = [(n, v.tolist(), n % 7) for n, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (900, None, 1)], "vec_id long, v array<long>, cluster int")
    expected, centroids = _plain(vectors, vectors[:15], 4)
    found = {r.vec_id: r for r in clustering.k_means(df, "vec_id", "v", 15, "vec_id", 4).collect()}
    assert len(found) == 500
    for n, (distance, cluster) in enumerate(expected):
        assert (found[n].cluster, found[n].distance, found[n].centroid) == (cluster, distance, centroids[cluster])
        assert found[n].cluster_inertia == sum(d for d, c in expected if c == cluster)
        assert found[n].inertia == sum(d for d, _ in expected)
    few = clustering.k_means(df.where("vec_id < 3"), "vec_id", "v", 15, "-vec_id", 2).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in few) == [(0, 2, 0), (1, 1, 0), (2, 0, 0)]
    assert clustering.k_means(df.where("false"), "vec_id", "v", 15, "vec_id").collect() == []
    with pytest.raises(Exception, match="can't be clustered exactly"):
        clustering.k_means(df.selectExpr("vec_id", "transform(v, x -> x << 20) as v"), "vec_id", "v", 3, "vec_id").collect()


def test_bounds_enclose_distances_and_spare_most_of_them():
    rng = np.random.default_rng(2)
    centres = rng.integers(-2_000, 2_000, (40, 64))
    vectors = centres[rng.integers(0, 40, 2_000)] + rng.integers(-200, 200, (2_000, 64))
    simplex = clustering.Simplex.over(np.concatenate([centres[:5], centres[:2], centres[5:12]]))
    assert len(simplex.pivots) == 12
    apexes, tops = simplex.apexes(vectors), simplex.apexes(centres)
    exact = ((vectors[:, None] - centres) ** 2).sum(2)
    flat = ((apexes[:, None, :-1] - tops[:, :-1]) ** 2).sum(2)
    assert (flat + (apexes[:, None, -1] - tops[:, -1]) ** 2 <= exact * (1 + 1e-6) + 1).all()
    assert (flat + (apexes[:, None, -1] + tops[:, -1]) ** 2 >= exact * (1 - 1e-6) - 1).all()
    cluster, distance, computed = clustering.nearest(vectors, apexes, centres, simplex)
    assert (cluster == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert computed < 0.25 * exact.size
