"""Gradient-boosted trees over a few numeric columns, with a constant fallback."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BoostedScore:
    """Scores rows by the probability of label 1.

    `labelled` needs a 0/1 column `label` and the feature columns, never null. Without rows
    of both labels there is nothing to learn, and every score is the share of label 1.
    """

    def __init__(self, labelled: DataFrame, features: list[str], trees: int = 12, depth: int = 4):
        self.features = features
        seen = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
        self.rate = seen.get(1, 0) / max(sum(seen.values()), 1)
        self.model = None
        if len(seen) == 2:
            rows = self._vector(labelled).select("inputs", F.col("label").cast("double").alias("label"))
            self.model = GBTClassifier(featuresCol="inputs", labelCol="label", maxIter=trees, maxDepth=depth,
                                       seed=7, minInstancesPerNode=5).fit(rows)

    def _vector(self, df: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=self.features, outputCol="inputs").transform(df)

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """`df` with the score added as a double column."""
        if self.model is None:
            return df.withColumn(name, F.lit(float(self.rate)))
        scored = self.model.transform(self._vector(df))
        return scored.withColumn(name, F.get(vector_to_array("probability"), F.lit(1))).drop(
            "inputs", "rawPrediction", "probability", "prediction")
