"""Logistic regression by Newton's method, over rows whose flags are the bits of one number.

Each step needs two sums over all rows, of the gradient and of the curvature.
Spark's tasks add them up from compact rows, so a step neither holds nor reads
a number for every feature of every row, and less than a dozen steps are enough.
The result is the one that Spark's own trainer searches for: the greatest
likelihood with a penalty on the squares of the standardised coefficients.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame

from retentia.operators.saved_models import description, write_description
from retentia.session import shared_scratch


def feature_matrix(batch: pa.RecordBatch, flags: int) -> tuple[np.ndarray, np.ndarray]:
    """Labels, and a line of features for each row: numbers, then flags."""
    label, packed, *numbers = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
    bits = np.unpackbits(packed.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, count=flags, bitorder="little")
    return label, np.column_stack([*numbers, bits]).astype(np.float64)


def added_up(rows: DataFrame, flags: int, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The total of ``sums(labels, features)`` over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sums(*feature_matrix(batch, flags)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()]), "total": pa.array([total.tobytes()], pa.binary())})

    # A row for each task, added in a fixed order, so that the same rows give the same model.
    parts = rows.mapInArrow(add, "part long, total binary").repartition(1).sortWithinPartitions("part").toLocalIterator()
    return sum(np.frombuffer(part["total"]) for part in parts)


def moments(label: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(x), label.sum()], x.sum(0), (x**2).sum(0)])


def newton_sums(at: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Loss, gradient and curvature at the coefficients ``at`` of standardised features; the last one is the intercept."""

    def sums(label: np.ndarray, x: np.ndarray) -> np.ndarray:
        x = np.column_stack([(x - mean) * scale, np.ones(len(x))])
        margin = x @ at
        small = np.exp(-np.abs(margin))
        chance = np.where(margin > 0, 1, small) / (1 + small)
        loss = (np.log1p(small) + np.maximum(margin, 0) - label * margin).sum()
        return np.concatenate([[loss], x.T @ (chance - label), ((x * (chance * (1 - chance))[:, None]).T @ x).ravel()])

    return sums


def fit_logistic(rows: DataFrame, numbers: Sequence[str], flags: int, penalty: float = 0.01, steps: int = 1000) -> LogisticRegressionModel:
    """A model that tells ``label`` 1 from 0 by ``numbers`` and the lowest bits of ``flags``; none may be null."""
    rows = rows.select("label", "flags", *numbers)
    width = len(numbers) + flags
    found = added_up(rows, flags, moments)
    count, ones, mean = found[0], found[1], found[2 : 2 + width] / found[0]
    variance = np.maximum(found[2 + width :] / count - mean**2, 0) * count / max(count - 1, 1)
    varies = variance > 1e-12 * (1 + mean**2)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, variance, 1)), 0)
    if ones in (0, count):
        return spark_logistic(rows, np.zeros(width), np.inf if ones else -np.inf)
    ridge = np.append(np.full(width, penalty), 0)
    at, move, least = np.append(np.zeros(width), np.log(ones / (count - ones))), np.zeros(width + 1), np.inf
    for _ in range(steps):
        sums = added_up(rows, flags, newton_sums(at + move, mean, scale)) / count
        loss = sums[0] + (ridge * (at + move) ** 2).sum() / 2
        if loss > least + 1e-12:  # too far
            move = move / 2
            continue
        at, least = at + move, loss
        slope = sums[1 : width + 2] + ridge * at
        move = -np.linalg.solve(sums[width + 2 :].reshape(width + 1, -1) + np.diag(ridge), slope)
        if -slope @ move < 1e-12:
            break
    weights = at[:-1] * scale
    return spark_logistic(rows, weights, at[-1] - weights @ mean)


def spark_logistic(rows: DataFrame, weights: np.ndarray, intercept: float) -> LogisticRegressionModel:
    spark = rows.sparkSession
    folder = shared_scratch(spark, "logistic")
    write_description(spark, description(spark, "LogisticRegression", folder[-12:], {}), folder)
    parts = [(2, len(weights), DenseVector([intercept]), DenseMatrix(1, len(weights), weights, True), False)]
    names = ["numClasses", "numFeatures", "interceptVector", "coefficientMatrix", "isMultinomial"]
    data = spark.createDataFrame(parts, names)
    data.selectExpr("int(numClasses)", "int(numFeatures)", *names[2:]).coalesce(1).write.parquet(f"{folder}/data")
    return LogisticRegressionModel.load(folder)
