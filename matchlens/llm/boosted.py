"""Gradient-boosted trees over feature columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``; all rows of a smaller table."""
    steps = 1_000_000
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < int(share * steps) + 1)


def fit_trees(
    labelled: DataFrame, features: list[str], trees: int = 12, depth: int = 4
) -> Callable[[DataFrame], DataFrame]:
    """Train on ``label`` (0 or 1) and return a function that adds ``score``, from 0 to 1.

    Where the labels are all equal, or there are none, every score is that
    label or 0.
    """
    low, high = labelled.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return lambda rows: rows.withColumn("score", F.lit(float(high or 0)))
    vector = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    learner = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth, seed=7)
    learner.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_predicted")
    model = learner.fit(vector.transform(labelled.withColumn("label", F.col("label").cast("double"))))

    def score(rows: DataFrame) -> DataFrame:
        scored = model.transform(vector.transform(rows))
        return scored.withColumn("score", vector_to_array("_probability")[1]).drop(
            "_features", "_probability", "_raw", "_predicted"
        )

    return score
