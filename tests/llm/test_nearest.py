import numpy as np

from cabinlens.llm.nearest import hadamard, nearest_neighbours

SCHEMA = "vec_id long, vector array<double>"


def brute_force(vectors, asks, count=5):
    ids = list(vectors)
    matrix = np.array([vectors[k] for k in ids])
    units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for ask in asks:
        scores = units @ units[ids.index(ask)]
        order = sorted((-round(s, 12), k) for s, k in zip(scores, ids) if k != ask)
        yield ask, [k for _, k in order[:count]]


def result(frame):
    found = {}
    for row in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append(row.vec_id)
    return found


def test_recall_on_random_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 48))
    vectors = {k: centres[k % 40] + 0.5 * draw.normal(size=48) for k in range(3000)}
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], SCHEMA)
    found = result(nearest_neighbours(frame, frame.where("vec_id % 50 = 0")))
    exact = dict(brute_force(vectors, range(0, 3000, 50)))
    assert found.keys() == exact.keys()
    assert np.mean([len(set(found[k]) & set(exact[k])) / 5 for k in exact]) >= 0.9


def test_odd_vectors_ties_and_few_candidates(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [-1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]), (8, [inf, 1.0]), (9, [nan, 1.0]), (None, [1.0, 1.0]), (10, [1.0, 2.0, 3.0])]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert result(nearest_neighbours(frame, frame)) == {0: [1, 2, 3], 1: [0, 2, 3], 2: [0, 1, 3], 3: [0, 1, 2]}
    assert nearest_neighbours(frame.where("false"), frame.where("false")).count() == 0


def test_large_group_of_equal_vectors_keeps_smallest_ids(spark):
    frame = spark.createDataFrame([(k, [1.0, 2.0, 3.0]) for k in range(600)], SCHEMA)
    found = result(nearest_neighbours(frame, frame.where("vec_id in (0, 599)"), share=100))
    assert found == {0: [1, 2, 3, 4, 5], 599: [0, 1, 2, 3, 4]}


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(hadamard(rows), axis=1), np.linalg.norm(rows, axis=1))
