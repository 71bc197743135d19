import numpy as np
import pytest

from quarry.llm.vectors import near_duplicate_embeddings, near_duplicate_vectors


def _brute_force(rows, threshold=0.9):
    unit = {}
    for i, (_, v) in enumerate(rows):
        if v and None not in v and np.isfinite(v).all() and any(v):
            v = np.array(v, np.float32).astype(float)
            unit[i] = v / np.linalg.norm(v)
    near = {i: {j for j in unit if j != i and len(unit[j]) == len(unit[i]) and unit[i] @ unit[j] >= threshold} for i in unit}
    out = []
    for i, (key, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((key, len(near.get(i, ())), least, key == least))
    return sorted(out, key=repr)


def _random(draw, n, dim=32):
    return draw.standard_normal((n, dim))


@pytest.mark.parametrize("k", [3, 10])
def test_equal_to_brute_force(spark, k):
    draw = np.random.default_rng(1)
    own = [_random(draw, 200)]
    own += [own[0][:40] + 0.1 * _random(draw, 40)]  # pairs
    own += [own[0][50] + 0.15 * _random(draw, 90), own[0][51] + 0.3 * _random(draw, 60)]  # groups larger than a list
    own += [np.repeat(own[0][60:61], 30, axis=0), own[0][61:62] * 5]  # copies, and one of another length
    rows = [(1000 - i, v.astype(np.float32).tolist()) for i, v in enumerate(np.concatenate(own))]
    nan, inf = float("nan"), float("inf")
    rows += [(1, None), (2, []), (3, [0.0] * 32), (4, [None] + [1.0] * 31), (5, [nan] * 32), (6, [inf] + [1.0] * 31),
             (7, [1.0, 2.0]), (8, [1.0, 2.1]), (None, rows[60][1]), (940, rows[60][1]), (9, [1.0] * 32), (9, [1.0] * 32)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, node int")
    got = near_duplicate_vectors(table, k=k, block=64, tile=40)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_force(rows)


def test_double_vectors_and_extreme_components(spark):
    rows = [(1, [1e200, 1e200]), (2, [1e-200, 1.1e-200]), (3, [-1.0, 1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_query_returns_every_vector(spark, sf_tiny):
    rows = near_duplicate_embeddings(spark, sf_tiny).collect()
    assert len(rows) == 500 and all(r.kept == (r.vec_id == r.component_id) for r in rows)
