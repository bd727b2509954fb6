"""Segments of similar accounts, found from their tenure, bills and add-ons.

The centres are fitted on distinct feature rows with their number of accounts.
Where these are many, the long search runs over the means of small cells of them,
whose number doesn't grow with the accounts, and its centres are then moved to the
means of all their accounts until they stay.
What is kept is one small table of centres and feature scales, from which any
accounts, new ones too, are assigned by an expression without another model.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.scoring import addon_count
from retentia.schema import ALL_ADDONS

SEGMENTS = 5
TRIES = 3
FEATURES = ["tenure", "MonthlyCharges", "TotalCharges", "addons"]
#: Up to so many different feature rows are searched as they are.
FEW_POINTS = 200_000
#: Cells to a standard deviation, and so many cells at least to tell segments apart.
CELLS, MIN_CELLS = 8, 1000
#: Centres stay when none moves farther, in standard deviations.
STILL, MAX_MOVES = 1e-3, 30
CENTRE_SCHEMA = "segment int, centre array<double>, means array<double>, deviations array<double>"


def _features(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("addons", addon_count(ALL_ADDONS)).withColumns({c: F.col(c).cast("double") for c in FEATURES})


def _scaled(means: Column, deviations: Column) -> Column:
    """Features less their mean, in standard deviations; what is missing is average."""
    values = [F.coalesce(F.try_divide(F.col(c) - means[i], deviations[i]), F.lit(0.0)) for i, c in enumerate(FEATURES)]
    return F.array(*values)


def _fit_centres(points: DataFrame, segments: int, seed: int) -> list[list[float]]:
    """Centres of the best of a few fits: the one with the fewest empty segments, then with the nearest points."""
    few = points.select("features").distinct().limit(segments + 1).select(vector_to_array("features")).toLocalIterator()
    different = [row[0] for row in few]
    if len(different) <= segments:
        return different
    fits = []
    for attempt in range(TRIES):
        model = KMeans(k=segments, weightCol="accounts", seed=seed + attempt, maxIter=200, tol=1e-6, initSteps=5).fit(points)
        fits.append((sum(size == 0 for size in model.summary.clusterSizes), model.summary.trainingCost, attempt, model))
    return [centre.tolist() for centre in min(fits)[-1].clusterCenters()]


def _cells(points: DataFrame) -> DataFrame:
    """The mean of the points in each small cell, with their number of accounts."""
    at, n = F.col("at"), F.col("accounts")
    cell = F.transform(at, lambda x: F.floor(x * CELLS))
    means = F.array(*[F.sum(at[i] * n) / F.sum(n) for i in range(len(FEATURES))])
    return points.groupBy(cell.alias("cell")).agg(array_to_vector(means).alias("features"), F.sum(n).alias("accounts"))


def _place_of_nearest(at: Column, centres: list[list[float]]) -> Column:
    """Which of ``centres``, from 0, is nearest; of equally near ones the first."""
    distances = [sum((at[i] - x) * (at[i] - x) for i, x in enumerate(centre)) for centre in centres]
    return (F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1).cast("int")


def _settle(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """``centres`` moved to the mean of the points nearest to them, until they stay."""
    at, n = F.col("at"), F.col("accounts")
    for _ in range(MAX_MOVES):
        sums = points.groupBy(_place_of_nearest(at, centres).alias("segment")).agg(F.array(*[F.sum(at[i] * n) / F.sum(n) for i in range(len(FEATURES))]).alias("mean"))
        moved = list(centres)
        for segment, mean in sums.toLocalIterator():  # a row for each segment
            moved[segment] = mean
        still = max(math.dist(a, b) for a, b in zip(centres, moved)) <= STILL
        centres = moved
        if still:
            break
    return centres


def _search(points: DataFrame, segments: int, seed: int) -> list[list[float]]:
    """Centres of ``points``, found over their cells if they are many."""
    if points.count() > FEW_POINTS:
        cells = _cells(points).repartition(points.sparkSession.sparkContext.defaultParallelism).persist()
        try:
            if cells.count() >= MIN_CELLS:
                return _settle(points, _fit_centres(cells, segments, seed))
        finally:
            cells.unpersist()
    return _fit_centres(points, segments, seed)


def find_segments(accounts: DataFrame, segments: int = SEGMENTS, seed: int = 42) -> DataFrame:
    """Centre of each segment, from 1 for the highest mean monthly bill, with the scales of the features.

    There are fewer than ``segments`` if fewer accounts differ.
    """
    spark = accounts.sparkSession
    rows = _features(accounts).groupBy(*FEATURES).agg(F.count("*").cast("double").alias("accounts")).persist()

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("accounts")) / F.sum(F.when(value.isNotNull(), F.col("accounts")))

    means = [value or 0.0 for value in rows.agg(*[mean(F.col(c)) for c in FEATURES]).first()]
    deviations = [value or 0.0 for value in rows.agg(*[F.sqrt(mean((F.col(c) - m) ** 2)) for c, m in zip(FEATURES, means)]).first()]
    scales = [F.array(*map(F.lit, values)) for values in (means, deviations)]
    points = rows.select(*FEATURES, "accounts", _scaled(*scales).alias("at")).withColumn("features", array_to_vector("at")).persist()
    found = _search(points, segments, seed)
    centres = spark.createDataFrame([(i, centre, means, deviations) for i, centre in enumerate(found)], CENTRE_SCHEMA)
    if found:
        bills = points.groupBy(_place_of_nearest(F.col("at"), found).alias("segment")).agg(mean(F.col("MonthlyCharges")).alias("bill"))
        order = Window.orderBy(F.desc_nulls_last("bill"), "segment")  # a row for each segment
        numbers = bills.select("segment", F.row_number().over(order).alias("number"))
        numbered = centres.join(numbers, "segment").select(F.col("number").alias("segment"), "centre", "means", "deviations").toLocalIterator()
        centres = spark.createDataFrame(list(numbered), CENTRE_SCHEMA)
    points.unpersist()
    rows.unpersist()
    return centres


def _nearest(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """``rows``, which have the features, with the segment of the nearest centre; of equally near ones the first."""
    known = centres.agg(F.sort_array(F.collect_list(F.struct(*centres.columns)))).scalar()
    first = F.get("_centres", 0)
    rows = rows.withColumn("_centres", known).withColumn("_at", _scaled(first["means"], first["deviations"]))

    def distance(at: Column, centre: Column) -> Column:
        return F.aggregate(F.zip_with(at, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)

    def nearest(at: Column) -> Column:
        return F.array_min(F.transform("_centres", lambda c: F.struct(distance(at, c["centre"]).alias("distance"), c["segment"].alias("segment"))))

    # An array of one, so that a row is scaled once and not for every centre.
    return rows.withColumn("segment", F.get(F.transform(F.array("_at"), nearest), 0)["segment"]).drop("_centres", "_at")


def assign_segments(accounts: DataFrame, centres: DataFrame) -> DataFrame:
    """``accounts``, their features as numbers, with the ``segment`` they are nearest to."""
    return _nearest(_features(accounts), centres)


def describe_segments(assigned: DataFrame) -> DataFrame:
    """Size, churn rate and mean features of each segment."""
    rate = F.try_divide(100.0 * F.count_if(F.col("Churn_Binary") == 1), F.count("*"))
    return assigned.groupBy("segment").agg(F.count("*").alias("accounts"), rate.alias("churn_rate_pct"), *[F.avg(c).alias(f"mean_{c}") for c in FEATURES])
