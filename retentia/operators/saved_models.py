"""Models of Spark ML put together from their parts, by way of the form in which Spark saves them."""

from __future__ import annotations

import json
import time

from pyspark.sql import SparkSession


def description(spark: SparkSession, kind: str, name: str, params: dict, **more) -> str:
    """What Spark notes down of a saved classification model of this ``kind``."""
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.classification.{kind}ClassificationModel".replace("RegressionClassification", "Regression"),
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{kind}_{name}",
            "paramMap": {"featuresCol": "features", "labelCol": "label", **params},
            "defaultParamMap": {},
            **more,
        }
    )


def write_description(spark: SparkSession, text: str, folder: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
