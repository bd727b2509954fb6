"""Near-duplicate vectors against all cosines, with copies, near copies and unusable vectors."""

from __future__ import annotations

import math

import numpy as np

from retentia.llm import embedding_dedup
from retentia.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label string, node string"


def brute_force(rows, threshold):
    """n_links and component_id of each row, from every pair."""

    def cosine(a, b):
        if not a or not b or any(x is None or not math.isfinite(x) for x in [*a, *b]):
            return 0.0
        width = max(len(a), len(b))
        a, b = (np.array([*v, *[0.0] * (width - len(v))]) for v in (a, b))
        a, b = (v / (np.abs(v).max() or 1) for v in (a, b))
        length = np.linalg.norm(a) * np.linalg.norm(b)
        return a @ b / length if length else 0.0

    near = [{j for j, b in enumerate(rows) if i != j and cosine(a[1], b[1]) >= threshold} for i, a in enumerate(rows)]
    result = []
    for i, row in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        smallest = min(rows[j][0] for j in reached)
        result.append((row[0], len(near[i]), smallest, smallest == row[0]))
    return sorted(result)


def found(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in near_duplicate_vectors(table, **options).collect())


def made_up_rows():
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 20))
    rows = [c.tolist() for c in centres]
    rows += [(c + random.normal(size=20) * spread).tolist() for c in centres for spread in (0.1, 0.2, 0.3, 0.35, 0.4)]
    rows += [rows[3]] * 30 + [[2 * x for x in rows[3]]] + [[1e200 * x for x in rows[4]]]
    rows += [None, [], [0.0] * 20, [None] * 20, [math.nan] * 20, [math.inf] + [1.0] * 19, rows[5][:19], [1.0]]
    return [(i * 7 % 1009, v) for i, v in enumerate(rows)]


def test_equals_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 7)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 25)
    rows = made_up_rows()
    rows += [rows[0], (rows[1][0], rows[40][1])]  # a repeated row and a repeated id
    assert found(spark, rows) == brute_force(rows, 0.95)
    assert found(spark, rows, threshold=0.6) == brute_force(rows, 0.6)


def test_no_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None)]) == [(1, 0, 1, True)]
