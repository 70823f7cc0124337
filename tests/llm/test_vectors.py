"""Clusters and whitening of vectors made up for the tests, against plain exact arithmetic."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from cohortkit.llm import centroids, whitening
from cohortkit.llm.vectors import grid_vectors

SCHEMA = "vec_id long, embedding array<double>, x string, cluster string"
SIZE = 4


def made_up_vectors():
    """Coarse random vectors, so that ties occur, with copies and unusable ones between them."""
    rng = random.Random(2)
    rows = [(k, [rng.randint(-9, 9) / 64 for _ in range(SIZE)]) for k in range(300)]
    rows += [(300 + k, rows[7][1]) for k in range(200)] + [rows[3], rows[3], (None, rows[5][1])]
    rows += [(900, None), (901, [0.1] * 3), (902, []), (903, [0.1, None, 0.1, 0.1]),
             (904, [math.nan] * SIZE), (905, [0.1, 0.1, 0.1, -math.inf]), (906, [1.0, -1e30, 0.0, 0.0])]
    return rows


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*row, "clash", "clash") for row in made_up_vectors()], SCHEMA)


def on_grid(rows):
    return [(k, [math.floor(64 * c) for c in v]) for k, v in rows if k is None or k < 900]


def test_clusters_equal_plain_distances(spark, vectors):
    rows = on_grid(made_up_vectors())
    by_hash = sorted((r for r in rows if r[0] is not None),
                     key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [x for _, x in by_hash[:5]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centres))

    for _ in range(3):
        members = [[x for _, x in rows if nearest(x)[1] == k] for k in range(5)]
        centres = [[sum(column) // len(own) for column in zip(*own)] if own else c
                   for own, c in zip(members, centres)]
    expected = sorted(((k, nearest(x)[1], nearest(x)[0]) for k, x in rows), key=str)
    found = centroids.cluster_vectors(vectors, 5, 3, SIZE).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=str) == expected
    assert {r.inertia for r in found} == {sum(d for _, _, d in expected)}
    assert all(r.centroid == centres[r.cluster] for r in found)
    assert all(r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster) for r in found)
    assert centroids.cluster_vectors(vectors.limit(0), 5, 3, SIZE).count() == 0
    assert {r.cluster for r in centroids.cluster_vectors(vectors.where("vec_id < 3"), 5, 1, SIZE).collect()} == {0, 1, 2}


def test_a_point_between_centroids_stays_with_the_smaller_number():
    planes = centroids.Bisectors(np.array([[0, 0], [4, 0], [0, 4], [4, 0]]))
    assert planes.nearest(np.array([[2, 2], [2, 0], [3, 1], [1, 3], [2, 5]])).tolist() == [0, 0, 1, 2, 2]


def test_whitened_vectors_have_the_identity_as_covariance(vectors):
    grid = grid_vectors(vectors, SIZE)
    rows = on_grid(made_up_vectors())
    found = whitening.whiten_vectors(grid, SIZE, 3).toPandas()
    assert len(found) == 3 * len(rows)
    distinct = sorted({tuple(x) for _, x in rows})
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    assert set(found["n"]) == {n}
    deviation = {k: sum((n * a - s) ** 2 for a, s in zip(x, sums)) for k, x in rows}
    assert all(deviation[None if math.isnan(r.vec_id) else r.vec_id] == r.deviation for r in found.itertuples())
    covariance = np.cov(np.array(distinct, float).T, bias=True)
    share = np.linalg.eigvalsh(covariance)[::-1] / np.trace(covariance)
    for k, part in found.groupby("component"):
        assert part.explained.iloc[0] == pytest.approx(share[k - 1], rel=1e-12)
    by_id = {k: tuple(x) for k, x in rows}
    wide = found[found.vec_id.notna()].drop_duplicates(["vec_id", "component"]).pivot(
        index="vec_id", columns="component", values="whitened")
    once = wide.loc[[k for k in wide.index if by_id[k] not in {by_id[j] for j in wide.index if j < k}]]
    assert np.abs(np.cov(once.to_numpy().T, bias=True) - np.eye(3)).max() < 1e-12
    assert found.identity_error.max() < 1e-12


def test_vectors_without_spread_have_no_components(spark, vectors):
    assert whitening.whiten_vectors(grid_vectors(vectors.limit(0), SIZE), SIZE).count() == 0
    assert whitening.whiten_vectors(grid_vectors(vectors.where("vec_id = 3"), SIZE), SIZE).count() == 0
    line = spark.createDataFrame([(k, [k, 2 * k, 5, 0]) for k in range(9)], "vec_id long, x array<long>")
    assert {r.component for r in whitening.whiten_vectors(line, SIZE).collect()} == {1}


def test_sums_of_far_vectors_stay_exact(spark):
    far = [(k, [(-1) ** k * (2 ** 27 - k), k * k, 3 ** k, 7]) for k in range(12)]
    frame = spark.createDataFrame(far, "vec_id long, x array<long>")
    sums = [sum(column) for column in zip(*(x for _, x in far))]
    expected = {k: sum((12 * a - s) ** 2 for a, s in zip(x, sums)) for k, x in far}
    assert {r.vec_id: r.deviation for r in whitening.whiten_vectors(frame, SIZE).collect()} == expected


@pytest.mark.parametrize("gap", [1e-3, 1e-7, 1e-10])
def test_close_eigenvalues_get_their_own_vectors(gap):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(24, 24)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis + basis @ (np.eye(24) - basis.T @ basis) / 2
    values = np.sort(np.concatenate([1 + gap * np.arange(6), 0.5 + gap * np.arange(3), rng.uniform(2, 9, 15)]))[::-1]
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.eigenpairs((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-14
    cosines = np.abs((vectors * basis).sum(axis=0)).astype(float)
    assert np.abs(1 - cosines).max() < 1e-15
    assert np.abs(np.abs(vectors) - np.abs(basis)).max() < max(1e-15, 1e-17 / gap)


def test_equal_eigenvalues_give_an_orthonormal_basis():
    matrix = np.diag([3.0, 3.0, 1.0, 0.0, 0.0])
    values, vectors = whitening.eigenpairs(matrix)
    assert values == pytest.approx([3, 3, 1, 0, 0], abs=1e-16)
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-15
    assert Fraction(float(np.abs(matrix @ vectors - vectors * values).max())) < Fraction(1, 10 ** 15)
