"""Clusters and codes of embeddings against plain searches over all centroids and entries. All vectors are made up."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pagesift.llm import vector_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, error string, point string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with copies, ties, odd rows, and columns whose names clash with those of the operators."""
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(300, 16)) * 0.3, 2).astype(np.float32)
    points[100:180] = points[7]
    points[200:220, :9] = points[8, :9]
    rows = [(k, [float(x) for x in p], [1, 2, None][k % 3], "x", "y", "z") for k, p in enumerate(points)]
    odd = [(900, None), (901, [float("nan")] * 16), (902, [float("inf")] + [0.0] * 15), (903, [None] + [0.0] * 15),
           (904, []), (905, [0.5] * 3)]
    return rows, spark.createDataFrame(rows + rows[:3] + [(k, v, 1, "", "", "") for k, v in odd], SCHEMA)


def grid(rows, steps):
    return [(row[0], [int(np.floor(np.float64(np.float32(x)) * steps)) for x in row[1]], row[2]) for row in rows]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(point, places):
    return min((squared(point, place), k) for k, place in enumerate(places))


def step(points, places):
    members = defaultdict(list)
    for point in points:
        members[nearest(point, places)[1]].append(point)
    return [[sum(xs) // len(xs) for xs in zip(*members[k])] if k in members else place for k, place in enumerate(places)]


def text_digest(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def test_clusters_equal_a_search_over_all_centroids(vectors):
    rows, table = vectors
    points = grid(rows + rows[:3], 256)
    places = [p for _, p, _ in sorted(points, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:12]]
    for _ in range(5):
        places = step([p for _, p, _ in points], places)
    found = [(k, *nearest(p, places)[::-1]) for k, p, _ in points]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    want = sorted((k, c, d, inertia[c], sum(inertia.values()), text_digest(places[c])) for k, c, d in found)
    got = vector_clusters.clustered(table, clusters=12, length=16)
    assert sorted(map(tuple, got.collect())) == want


def test_codes_equal_a_search_over_all_entries(vectors):
    rows, table = vectors
    points = grid(rows + rows[:3], 1024)
    first = [p for _, p, _ in sorted(points, key=lambda r: r[:2])[:20]]
    books = []
    for part in range(4):
        cut = slice(part * 4, part * 4 + 4)
        book = [p[cut] for p in first]
        for _ in range(4):
            book = step([p[cut] for _, p, _ in points], book)
        books.append(book)
    found = []
    for k, p, label in points:
        parts = [nearest(p[part * 4:part * 4 + 4], books[part]) for part in range(4)]
        found.append((k, bytes(entry for _, entry in parts).hex(), sum(error for error, _ in parts), label))
    by_label = Counter()
    for _, _, error, label in found:
        by_label[label] += error
    digest = text_digest([x for book in books for entry in book for x in entry])
    got = vector_codes.compressed(table.filter("vec_id != 905"), entries=20).collect()
    assert sorted(map(tuple, got)) == sorted((k, code, error, by_label[label], digest) for k, code, error, label in found)


def test_neighbour_lists_find_ties_and_the_first_of_equal_centroids():
    rng = np.random.default_rng(1)
    places = rng.integers(-3, 4, size=(30, 3))
    places[20:25] = places[3]
    points = rng.integers(-4, 5, size=(500, 3))
    cluster, distance = vector_clusters.Centroids(places).nearest(points)
    apart = ((points[:, None] - places) ** 2).sum(2)
    assert (cluster == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_few_or_no_usable_vectors(spark, vectors):
    _, table = vectors
    for name, run in (("cluster", lambda t: vector_clusters.clustered(t, length=16)), ("code", vector_codes.compressed)):
        assert run(table.limit(0)).count() == 0 and run(table.filter("vec_id in (900, 901, 902, 903, 904)")).count() == 0
        one = run(table.filter("vec_id = 5")).collect()
        assert len(one) == 1 and one[0][name] in (0, "00000000")
    far = spark.createDataFrame([(1, [1e300] * 64, 1), (2, [-1e300] * 64, 1), (None, [0.0] * 64, None)],
                                "vec_id long, embedding array<double>, label int")
    assert vector_clusters.clustered(far).count() == 3 and vector_codes.compressed(far).count() == 3
