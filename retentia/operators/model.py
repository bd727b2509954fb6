"""Churn classifiers trained and evaluated with Spark ML.

* Encoding: numbers as they are, every label column one-hot over its known
  domain with the alphabetically first level dropped.  The encoding is a
  ``SQLTransformer`` stage, so a saved model carries it.
* Split: a stable hash of the account key sends about one account in five
  to the test side; it depends on neither row order nor partitioning.
* Models: L2-regularised logistic regression, a decision tree and a
  100-tree random forest, each a Spark ML pipeline fitted on the train side.
  They are fitted by :mod:`retentia.operators.logistic` and
  :mod:`retentia.operators.forest` from rows that hold all flags in one number,
  which takes a fraction of the time and memory of Spark's own trainers.
* Evaluation: accuracy, confusion counts and per-class precision/recall/F1
  are aggregates over the prediction rows; only the tiny metric tables and
  the forest's importance vector (one number per feature) reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.operators.forest import ForestShape, grow_forest, grow_tree
from retentia.operators.logistic import fit_logistic
from retentia.schema import DOMAINS, KEY, TENURE_BANDS, UNKNOWN_BAND

NUMERIC_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]
CATEGORICAL_FEATURES = [
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "tenure_band",
]
MODEL_NAMES = ["logistic", "tree", "forest"]
SEED = 42
FOREST = ForestShape(trees=100, depth=8, rows_per_node=10, seed=SEED)
TEST_PERCENT = 20
SPLIT_SALT = "churn-split-42"


def levels(column: str) -> list[str]:
    domain = TENURE_BANDS + [UNKNOWN_BAND] if column == "tenure_band" else DOMAINS[column]
    return sorted(domain)


def feature_names() -> list[str]:
    """Model feature names in assembler order."""
    names = list(NUMERIC_FEATURES)
    for c in CATEGORICAL_FEATURES:
        names += [f"{c}_{level}" for level in levels(c)[1:]]
    return names


def _feature_exprs() -> list[tuple[str, Column]]:
    out = [(c, F.col(c).cast("double")) for c in NUMERIC_FEATURES]
    for c in CATEGORICAL_FEATURES:
        for level in levels(c)[1:]:
            out.append((f"{c}_{level}", F.when(F.col(c) == level, F.lit(1.0)).otherwise(F.lit(0.0))))
    return out


def churn_features(accounts: DataFrame) -> DataFrame:
    """Long-form model features of labelled accounts: (customerID, feature, value, label)."""
    structs = [F.struct(F.lit(name).alias("feature"), expr.alias("value")) for name, expr in _feature_exprs()]
    labelled = accounts.filter(F.col("Churn_Binary").isNotNull())
    return labelled.select(KEY, F.col("Churn_Binary").alias("label"), F.explode(F.array(*structs)).alias("f")).select(
        KEY, F.col("f.feature").alias("feature"), F.col("f.value").alias("value"), "label"
    )


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def encoding_stage() -> SQLTransformer:
    """One-hot encoding as a SQL stage: feature i becomes column ``f_i``."""
    parts = []
    i = 0
    for c in NUMERIC_FEATURES:
        parts.append(f"CAST(`{c}` AS DOUBLE) AS f_{i}")
        i += 1
    for c in CATEGORICAL_FEATURES:
        for level in levels(c)[1:]:
            parts.append(f"CASE WHEN `{c}` = {_sql_literal(level)} THEN 1D ELSE 0D END AS f_{i}")
            i += 1
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def is_test_account() -> Column:
    """Stable pseudo-random 80/20 split by account key."""
    return F.pmod(F.xxhash64(F.lit(SPLIT_SALT), F.col(KEY)), F.lit(100)) < F.lit(TEST_PERCENT)


def labelled_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("Churn_Binary").isNotNull()).withColumn("label", F.col("Churn_Binary").cast("double"))


def feature_columns() -> tuple[list[str], list[str]]:
    """The encoded columns that models read, in the order of ``feature_names``: numbers, then flags."""
    first = len(NUMERIC_FEATURES)
    return [f"f_{i}_imputed" for i in range(first)], [f"f_{i}" for i in range(first, len(feature_names()))]


def packed_labels() -> Column:
    """All flags of ``encoding_stage`` as the bits of one number, the first one lowest."""
    bits, at = [], 0
    for c in CATEGORICAL_FEATURES:
        found = F
        for level in levels(c)[1:]:
            found = found.when(F.col(c) == level, F.lit(1 << at).cast("long"))
            at += 1
        bits.append(found.otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def fit_models(names: list[str], train: DataFrame) -> dict[str, PipelineModel]:
    """The named models, each with the preparation of its input: encode, fill in missing numbers, assemble."""
    numbers, flags = feature_columns()
    encoded = [c.removesuffix("_imputed") for c in numbers]
    values = [F.col(c).cast("double").alias(name) for c, name in zip(NUMERIC_FEATURES, encoded)]
    # With the key, rows that come partitioned by it aren't shuffled again.
    rows = train.select(KEY, "label", packed_labels().alias("flags"), *values).persist()  # cleaned once for all models
    try:
        imputer = Imputer(inputCols=encoded, outputCols=numbers, strategy="median").fit(rows)
        filled = imputer.transform(rows)
        fit = {
            "logistic": lambda: fit_logistic(filled, numbers, len(flags), penalty=0.01, steps=1000),
            "tree": lambda: grow_tree(filled, numbers, len(flags), depth=6, rows_per_node=20),
            "forest": lambda: grow_forest(filled, numbers, len(flags), FOREST),
        }
        prepared = [encoding_stage(), imputer, VectorAssembler(inputCols=numbers + flags, outputCol="features")]
        return {name: PipelineModel([*prepared, fit[name]()]) for name in names}
    finally:
        rows.unpersist()


def train_models(accounts: DataFrame, partitions: int | None = None) -> dict[str, PipelineModel]:
    """Fit the three churn models on the train side of the split.

    The train rows are hash-partitioned and sorted by key first, so the fitted
    models do not depend on how the input happened to be partitioned.
    """
    spark = accounts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    train = labelled_accounts(accounts).filter(~is_test_account())
    return fit_models(MODEL_NAMES, train.repartition(n, KEY).sortWithinPartitions(KEY))


def train_early_warning(examples: DataFrame) -> PipelineModel:
    """A logistic model of what becomes of active accounts, fitted on the train side of the split."""
    train = examples.filter(~is_test_account()).withColumn("label", F.col("label").cast("double"))
    return fit_models(["logistic"], train)["logistic"]


def early_warnings(warning: PipelineModel, examples: DataFrame) -> DataFrame:
    """(customerID, known_at, label, churn_probability) for every test account."""
    scored = warning.transform(examples.filter(is_test_account()))
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select(KEY, F.col("extracted_at").alias("known_at"), "label", risk.alias("churn_probability"))


def save_models(models: dict[str, PipelineModel], folder: str) -> None:
    """Save each fitted pipeline (encoding included) to a new folder."""
    for name, model in models.items():
        model.write().save(f"{folder.rstrip('/')}/{name}")


def load_models(folder: str) -> dict[str, PipelineModel]:
    return {name: PipelineModel.load(f"{folder.rstrip('/')}/{name}") for name in MODEL_NAMES}


def _prepared(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with their ``features``, as vectors that hold zeros too: trees look these up much faster."""
    return PipelineModel(model.stages[:-1]).transform(rows).withColumn("features", array_to_vector(vector_to_array("features")))


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.stages[-1].transform(_prepared(model, rows))
    return out.select(
        KEY,
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability"))[1].alias("probability"),
        *[c for c in ("Churn_Binary", "MonthlyCharges") if c in rows.columns],
    )


def predict_test(models: dict[str, PipelineModel], accounts: DataFrame) -> DataFrame:
    """(model, customerID, label, prediction, probability) for every test account."""
    test = labelled_accounts(accounts).filter(is_test_account())
    # The models share the preparation of their input, so accounts are cleaned and prepared once for all.
    rows = _prepared(models[MODEL_NAMES[0]], test).select(KEY, F.col("Churn_Binary").cast("int").alias("label"), "features")
    for name in MODEL_NAMES:
        found = F.struct(
            F.lit(name).alias("model"),
            F.col("prediction").cast("int").alias("prediction"),
            vector_to_array(F.col("probability"))[1].alias("probability"),
        )
        rows = models[name].stages[-1].transform(rows).withColumn(name, found).drop("rawPrediction", "prediction", "probability")
    found = rows.select(KEY, "label", F.explode(F.array(*MODEL_NAMES)).alias("found"))
    return found.select("found.model", KEY, "label", "found.prediction", "found.probability")


def accuracy_table(predictions: DataFrame) -> DataFrame:
    g = predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.sum(F.col("label")).alias("_ones"),
    )
    ones = F.col("_ones").cast("double")
    rows = F.col("test_rows").cast("double")
    return g.select("model", "test_rows", "accuracy", (F.greatest(ones, rows - ones) / rows).alias("majority_rate"))


def confusion(predictions: DataFrame) -> DataFrame:
    """All four (actual, predicted) cells per model, empty cells as 0."""
    counts = predictions.groupBy("model", F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = predictions.select("model").distinct().select(
        "model",
        F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)])).alias("c"),
    ).select("model", "c.actual", "c.predicted")
    return cells.join(counts, ["model", "actual", "predicted"], "left").select(
        "model", "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    y, p = F.col("label"), F.col("prediction")

    def cnt(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    g = predictions.groupBy("model").agg(
        cnt((y == 1) & (p == 1)).alias("tp1"),
        cnt((y == 0) & (p == 0)).alias("tp0"),
        cnt(p == 1).alias("pp1"),
        cnt(p == 0).alias("pp0"),
        cnt(y == 1).alias("s1"),
        cnt(y == 0).alias("s0"),
    )

    def safe(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    prec = {k: safe(F.col(f"tp{k}"), F.col(f"pp{k}")) for k in (0, 1)}
    rec = {k: safe(F.col(f"tp{k}"), F.col(f"s{k}")) for k in (0, 1)}
    f1 = {k: safe(prec[k] * rec[k] * 2.0, prec[k] + rec[k]) for k in (0, 1)}
    total = F.col("s0") + F.col("s1")
    acc = safe(F.col("tp0") + F.col("tp1"), total)
    w0 = safe(F.col("s0"), total)
    w1 = safe(F.col("s1"), total)

    def row(label: str, pr, rc, f, support) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            pr.cast("double").alias("precision"),
            rc.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = [
        row("0", prec[0], rec[0], f1[0], F.col("s0")),
        row("1", prec[1], rec[1], f1[1], F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (prec[0] + prec[1]) / 2.0, (rec[0] + rec[1]) / 2.0, (f1[0] + f1[1]) / 2.0, total),
        row("weighted avg", prec[0] * w0 + prec[1] * w1, rec[0] * w0 + rec[1] * w1, f1[0] * w0 + f1[1] * w1, total),
    ]
    return g.select("model", F.explode(F.array(*rows)).alias("r")).select("model", "r.*")


def feature_importance(spark, forest: PipelineModel, top: int = 10) -> DataFrame:
    """The forest's top features by normalised impurity importance, ties by name."""
    importances = forest.stages[-1].featureImportances.toArray().tolist()
    rows = list(zip(feature_names(), [float(v) for v in importances]))
    # One row per model feature: a few dozen rows, not data.
    df = spark.createDataFrame(rows, "feature string, importance double")
    ranked = df.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int").alias("rank"),
        "feature",
        "importance",
    )


def score_active(forest: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Churn probability of every still-active account under the forest model."""
    active = accounts.filter(F.col("Churn_Binary") == 0)
    scored = _scored(forest, active)
    return scored.select(
        KEY,
        F.col("probability").alias("churn_probability"),
        "MonthlyCharges",
        (F.col("MonthlyCharges") * F.lit(12)).cast("decimal(12,2)").alias("annual_value"),
    )
