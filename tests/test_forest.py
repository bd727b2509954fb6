"""A forest grown by counts is one that Spark can use, and takes every row into account."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from retentia.operators.forest import Counter, ForestShape, drawn_rows, fit_forest, next_level


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: label 1 needs a large number together with the flag.
    number, flag = F.col("id") % 100, (F.col("id") % 7 < 3).cast("double")
    label = ((number >= 60) & (flag == 1)).cast("double")
    made = spark.range(4000).select(number.cast("double").alias("number"), flag.alias("flag"), (F.col("id") % 2).cast("double").alias("noise"), label.alias("label"))
    return VectorAssembler(inputCols=["number", "flag", "noise"], outputCol="features").transform(made)


def test_finds_what_the_label_depends_on(rows, scratch):
    forest = fit_forest(rows, ["number"], ["flag", "noise"], shape=ForestShape(trees=12, depth=4))
    assert forest.getNumTrees == 12 and forest.numFeatures == 3
    wrong = forest.transform(rows).filter("prediction != label").count()
    assert wrong <= 0.05 * 4000
    number, flag, noise = forest.featureImportances.toArray()
    assert min(number, flag) > 0.2 and noise < 0.05
    # Each tree's root holds a bootstrap sample as large as the table.
    sizes = [tree._call_java("rootNode").impurityStats().count() for tree in forest.trees]
    assert np.mean(sizes) == pytest.approx(4000, rel=0.05) and len(set(sizes)) > 1
    forest.write().save(f"{scratch}/forest")
    assert RandomForestClassificationModel.load(f"{scratch}/forest").toDebugString == forest.toDebugString


def test_order_and_partitions_of_the_rows_do_not_matter(rows):
    shape = ForestShape(trees=3, depth=3)
    first, again = (fit_forest(r, ["number"], ["flag", "noise"], shape=shape) for r in (rows, rows.orderBy(F.rand(1)).repartition(3)))
    assert [t.toDebugString.split("\n", 1)[1] for t in first.trees] == [t.toDebugString.split("\n", 1)[1] for t in again.trees]


def test_repeated_rows_are_drawn_as_often_as_single_ones():
    n = np.array([1] * 50_000 + [5] * 10_000)
    drawn = drawn_rows(n, [1])
    for some, mean in ((drawn[:50_000], 1), (drawn[50_000:], 5)):
        assert some.mean() == pytest.approx(mean, rel=0.03) and some.var() == pytest.approx(mean, rel=0.06)


def test_counts_of_a_level_are_those_of_its_rows():
    """Every node, feature and bin counted one by one, deeper than the steps that blocks share."""
    random, bits, depth = np.random.default_rng(3), [3, 2] + [1] * 9, 6
    widths = np.array([2 * 2**b for b in bits])
    bins = np.array([random.integers(0, 2**b, 3000) for b in bits])
    label, drawn = random.integers(0, 2, 3000), random.integers(0, 4, 3000)
    code = label + sum(line << at for line, at in zip(bins, np.cumsum([1, *bits[:-1]])))
    feature, cut = random.integers(0, len(bits), 127), np.zeros(127, dtype=np.int64)
    for single in (False, True):
        nodes = [n for n in range(63, 127) if n % 5]
        level = next_level(ForestShape(single=single), 0, feature, cut, nodes, widths)
        counter = Counter(level, depth, bits)
        counter.add(code, (2 * bins + label).astype(np.uint8), drawn)
        expected = np.zeros(level.size)
        for i in range(3000):
            node = 0
            for _ in range(depth):
                node = 2 * node + 1 + (bins[feature[node], i] > cut[node])
            if node in nodes:
                for f, start in zip(level.tried[nodes.index(node)], level.start[nodes.index(node)]):
                    expected[start + 2 * bins[f, i] + label[i]] += drawn[i]
        assert (counter.total() == expected).all()
