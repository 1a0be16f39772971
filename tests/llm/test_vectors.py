"""Codes and clusters of vectors on small invented rows, against plain versions that compare everything."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from lakelayer.llm import cover_tree_codes, hilbert_clusters
from lakelayer.llm.vectors import squared_distances

VECTORS = "vec_id long, embedding array<double>, label string, vector int, id int, cluster string, code int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, list | None, str | None]]:
    """Invented vectors around a few centres, with one value in a third of the rows, and rows without a usable vector."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 64)) * 0.4
    same = centres[0].tolist()
    rows = [(k, same if k % 3 == 0 else (centres[k % 5] + rng.normal(size=64) * 0.02).tolist(), f"l{k % 4}" if k % 9 else None) for k in range(900)]
    rows += [(900 + k, rng.normal(size=64).round(1).tolist(), "far") for k in range(300)]
    rows += [rows[7], rows[7]]
    broken = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [0.5] * 63 + [-math.inf], [0.5] * 65]
    return rows + [(-9 + k, v, "broken") for k, v in enumerate(broken)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x", 3) for r in rows], VECTORS).repartition(5)


def usable(rows, scale):
    rows = sorted((r for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[1]))
    return rows, np.array([[math.floor(scale * x) for x in r[1]] for r in rows], np.int64).reshape(-1, 64)


def lloyd(vectors, centres, rounds):
    """Plain rounds with exact integers; returns the last assignment, distances and centres."""
    nearest = lambda: ((vectors[:, None] - centres[None]) ** 2).sum(2)
    for _ in range(rounds):
        best = nearest().argmin(1)
        centres = np.array([vectors[best == k].sum(0) // (best == k).sum() if (best == k).any() else c for k, c in enumerate(centres)])
    return nearest().argmin(1), nearest().min(1), centres


def test_codes_match_brute_force(spark, vectors):
    coded, books = cover_tree_codes.compress_vectors(frame(spark, vectors), keep=["label"])
    assert coded.columns == ["vec_id", "label", "code", "error"]
    rows, whole = usable(vectors, 1024)
    codes, errors = [""] * len(rows), np.zeros(len(rows), np.int64)
    for part in range(4):
        own = whole[:, 16 * part : 16 * part + 16]
        best, distance, centres = lloyd(own, own[:256], 4)
        assert (centres == books[part]).all()
        codes = [code + f"{k:02x}" for code, k in zip(codes, best)]
        errors += distance
    want = sorted((r[0], r[2] or "", code, int(e)) for r, code, e in zip(rows, codes, errors))
    assert sorted((r.vec_id, r.label or "", r.code, r.error) for r in coded.collect()) == want


def test_clusters_match_brute_force(spark, vectors):
    found, centroids = hilbert_clusters.cluster_vectors(frame(spark, vectors))
    rows, whole = usable(vectors, 64)
    first = sorted(range(len(rows)), key=lambda k: (hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest(), rows[k][1]))[:16]
    best, distance, centres = lloyd(whole, whole[first], 3)
    assert (centres == centroids).all()
    assert sorted(map(tuple, found.collect())) == sorted((r[0], int(b), int(d)) for r, b, d in zip(rows, best, distance))


@pytest.mark.parametrize("size", [0, 1, 5])
def test_few_vectors(spark, vectors, size):
    rows = [r for r in vectors if r[2] == "broken"] + [(k, [float(k)] * 64, None) for k in range(size)]
    coded, books = cover_tree_codes.compress_vectors(frame(spark, rows))
    assert sorted(map(tuple, coded.collect())) == [(k, f"{k:02x}" * 4, 0) for k in range(size)]
    assert books.shape == (4, size, 16)
    found, centroids = hilbert_clusters.cluster_vectors(frame(spark, rows))
    assert [r.distance for r in found.collect()] == [0] * size and len(centroids) == size


def test_very_large_components_are_cut(spark):
    rows = [(1, [1e300] * 64, None), (2, [-1e300] * 64, None), (3, [0.0] * 64, None)]
    coded, _ = cover_tree_codes.compress_vectors(frame(spark, rows))
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0]


def test_cover_tree_keeps_points_together():
    points = np.random.default_rng(1).integers(-50, 50, (400, 8))
    points[100:200] = points[0]
    tree, place = cover_tree_codes.cover_tree(points)
    assert (tree.points[place] == points).all() and tree.counts.sum() == 400
    at = 0
    for size in tree.sizes:
        firsts, centres, radii = (x[at : at + size] for x in (tree.firsts, tree.centres, tree.radii))
        for first, end, centre, radius in zip(firsts, [*firsts[1:], len(tree.points)], centres, radii):
            assert first <= centre < end
            assert squared_distances(tree.points[first:end], tree.points[centre : centre + 1]).max() <= radius**2 + 1e-6
        at += size


def test_hilbert_order_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_clusters.hilbert_keys(cells, 3)
    assert len(set(keys)) == 512
    path = cells[sorted(range(512), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_never_exclude_the_nearest_centroid():
    rng = np.random.default_rng(2)
    for _ in range(50):
        vectors, centroids = rng.integers(-9, 9, (20, 4)), rng.integers(-20, 20, (12, 4))
        nearest = squared_distances(vectors, centroids).argmin(1)
        assert set(nearest) <= set(hilbert_clusters.candidates(vectors.min(0), vectors.max(0), centroids))
