"""Newton's method finds the coefficients that Spark's own trainer finds."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from retentia.operators.forest import packed_flags
from retentia.operators.logistic import fit_logistic


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: the label depends on a large number and a flag; another flag never varies.
    number, flag, noise = F.col("id") % 97 * 40, (F.col("id") % 7 < 3).cast("double"), (F.col("id") % 5 == 1).cast("double")
    label = (F.pmod(F.xxhash64("id"), F.lit(100)) < 10 + number / 60 + 20 * flag).cast("double")
    made = spark.range(5000).select(number.cast("double").alias("number"), flag.alias("a"), noise.alias("b"), F.lit(1.0).alias("c"), label.alias("label"))
    return VectorAssembler(inputCols=["number", "a", "b", "c"], outputCol="features").transform(made).withColumn("flags", packed_flags(["a", "b", "c"]))


def test_same_model_as_by_sparks_trainer(rows):
    found = fit_logistic(rows, ["number"], 3, penalty=0.01)
    expected = LogisticRegression(maxIter=1000, regParam=0.01, tol=1e-10).fit(rows)
    assert found.coefficients.toArray() == pytest.approx(expected.coefficients.toArray(), rel=1e-4, abs=1e-7)
    assert found.intercept == pytest.approx(expected.intercept, rel=1e-4)
    chances = [{round(r["probability"][1], 4) for r in m.transform(rows).select("probability").distinct().toLocalIterator()} for m in (found, expected)]
    assert len(chances[0] ^ chances[1]) <= 0.05 * len(chances[0])


def test_one_label_only(rows):
    never = fit_logistic(rows.withColumn("label", F.lit(0.0)), ["number"], 3)
    assert never.transform(rows).filter("prediction = 1").isEmpty()
