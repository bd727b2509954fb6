"""The distributed global rank equals a brute-force sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retentia.operators.ranking import global_rank


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(f"k{i:05d}", rng.choice([0.1, 0.2, 0.5, 0.9, None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, score double").repartition(7)
    ranked = global_rank(df, [F.col("score").desc_nulls_last(), F.col("key").asc()], partitions=5)
    got = [(r["key"], r["rank"]) for r in ranked.orderBy("rank").collect()]
    expected_keys = [k for k, _ in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == [(k, i + 1) for i, k in enumerate(expected_keys)]
