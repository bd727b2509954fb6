"""Structural checks of the churn models: split, metrics recomputed, accuracy floor."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retentia.operators import model
from retentia.plans import data_tables


@pytest.fixture(scope="module")
def predictions(spark, small_dir):
    return data_tables.churn_model_train(spark, small_dir).cache()


def test_split_is_stable_and_about_one_in_five(spark, medium_dir):
    accounts = data_tables.clean_accounts(spark, medium_dir).filter(F.col("Churn_Binary").isNotNull())
    flags = accounts.select("customerID", model.is_test_account().alias("t"))
    total = flags.count()
    test = flags.filter("t").count()
    assert total >= 1000 and 0.19 <= test / total <= 0.21
    again = accounts.repartition(5).select("customerID", model.is_test_account().alias("t")).filter("t").count()
    assert again == test


def test_predictions_cover_each_test_account_once_per_model(predictions):
    counts = {r["model"]: r["n"] for r in predictions.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customerID").alias("d")).collect()}
    assert set(counts) == {"logistic", "tree", "forest"}
    assert len(set(counts.values())) == 1
    bad = predictions.filter((F.col("probability") < 0) | (F.col("probability") > 1) | ~F.col("prediction").isin(0, 1)).count()
    assert bad == 0


def test_accuracy_not_below_majority_rate(predictions):
    for row in model.accuracy_table(predictions).collect():
        assert row["accuracy"] >= row["majority_rate"] - 0.02, row


def test_confusion_and_report_agree_with_predictions(predictions):
    rows = model.confusion(predictions).collect()
    report = {(r["model"], r["label"]): r for r in model.classification_report(predictions).collect()}
    local = [tuple(r) for r in predictions.select("model", "label", "prediction").collect()]
    for name in ("logistic", "tree", "forest"):
        cells = {(r["actual"], r["predicted"]): r["n"] for r in rows if r["model"] == name}
        assert len(cells) == 4
        mine = [(y, p) for m, y, p in local if m == name]
        assert sum(cells.values()) == len(mine)
        for (a, p), n in cells.items():
            assert n == sum(1 for y, q in mine if y == a and q == p)
        for k in (0, 1):
            tp = cells[(k, k)]
            predicted = cells[(0, k)] + cells[(1, k)]
            actual = cells[(k, 0)] + cells[(k, 1)]
            precision = tp / predicted if predicted else 0.0
            recall = tp / actual if actual else 0.0
            assert report[(name, str(k))]["precision"] == pytest.approx(precision)
            assert report[(name, str(k))]["recall"] == pytest.approx(recall)
            assert report[(name, str(k))]["support"] == actual
        assert report[(name, "accuracy")]["f1"] == pytest.approx((cells[(0, 0)] + cells[(1, 1)]) / len(mine))


def test_feature_encoding_drops_first_level(spark, small_dir):
    names = model.feature_names()
    assert "Contract_Month-to-month" not in names and "Contract_One year" in names
    assert "tenure_band_0-12 months" not in names and "tenure_band_Unknown" in names
    feats = data_tables.churn_features(spark, small_dir)
    per_account = feats.groupBy("customerID").agg(F.count(F.lit(1)).alias("n")).select("n").distinct().collect()
    assert [r["n"] for r in per_account] == [len(names)]


def test_importance_and_scores(spark, small_dir):
    top = data_tables.feature_importance(spark, small_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    values = [r["importance"] for r in top]
    assert values == sorted(values, reverse=True) and min(values) >= 0
    scored = data_tables.score_active_accounts(spark, small_dir)
    rows = scored.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    probs = [r["churn_probability"] for r in rows]
    assert probs == sorted(probs, reverse=True)


def test_packed_labels_are_the_encoded_flags(spark, small_dir):
    from retentia.operators.forest import packed_flags

    accounts = data_tables.clean_accounts(spark, small_dir)
    encoded = model.encoding_stage().transform(accounts.withColumn("packed", model.packed_labels()))
    flags = model.feature_columns()[1]
    assert encoded.filter(F.col("packed") != packed_flags(flags)).isEmpty()
    assert encoded.filter("packed > 0").count() > 0.9 * accounts.count()


def test_accounts_are_scored_before_they_are_ranked(spark, small_dir, monkeypatch):
    """Ranking reads its rows more than once, which must not score them again."""
    ranked, rank = [], data_tables.global_rank
    monkeypatch.setattr(data_tables, "global_rank", lambda df, order: ranked.append(df) or rank(df, order))
    data_tables.score_active_accounts(spark, small_dir)
    files = ranked[0].inputFiles()
    assert files and all("scored-accounts" in f for f in files)
