from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from retentia.llm import topk_search
from retentia.llm.topk_search import top_k_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k):
    usable = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if i % 5 == 0):
        exact = {i: sum(a * b for a, b in zip(usable[q], v)) for i, v in usable.items() if i != q}
        scores = sorted((-min(max(score, -(2**63)), 2**63 - 1), i) for i, score in exact.items())
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 4)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)], "x") for i in range(60)]
    rows += [(i, rows[3][1], "tie") for i in range(60, 75)]
    rows += [(80, None, None), (85, [1.0, None], None), (90, [float("nan")], None), (95, [float("inf"), 1.0], None), (100, [], None), (101, [0.5], None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = top_k_search(df, F.col("vec_id") % 5 == 0, k=4)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 4)


def test_components_of_any_size(spark):
    rng = np.random.default_rng(2)
    sizes = [1e-3, 1.0, 1e3, 1.5e6, 2e6, 3e6, 4e6, 1e7]
    rows = [(i, [float(np.float32(x * sizes[i % 8])) for x in rng.normal(size=3)], None) for i in range(40)]
    found = top_k_search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=39)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 39)


def test_scores_outside_a_long(spark):
    rows = [(0, [1e30, 1.0], None), (1, [1e30, 0.0], None), (2, [1e20, 5.0], None), (3, [-1e30, 0.0], None), (4, [0.0, 2.0], None)]
    found = top_k_search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 2**63 - 1), (2, 2**63 - 1), (4, 2 * 256**2), (3, -(2**63))]


def test_repeated_ids_count_once(spark):
    rows = [(0, [1.0, 0.0], None), (0, [0.0, 1.0], None), (1, [5.0, 0.0], None), (1, [4.0, 9.0], None), (2, [3.0, 0.0], None), (3, [0.0, 2.0], None), (4, [1.0, 1.0], None)]
    found = top_k_search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, k=3).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"] >> 16) for r in found) == [(1, 1, 9), (2, 2, 3), (3, 3, 2)]


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0], None)], SCHEMA)
    assert top_k_search(one, F.col("vec_id") % 5 == 0).count() == 0
    assert top_k_search(one.limit(0), F.col("vec_id") % 5 == 0).count() == 0
