"""The trend model: random-forest training, batch scoring and feature importance."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmill.operators.features import vector_as_array


def forest(label: str = "trend", features: str = "features", num_trees: int = 100, seed: int = 42, max_depth: int = 5, max_bins: int = 32) -> RandomForestClassifier:
    """A random-forest classifier with the usual defaults: Gini impurity, bootstrap, ``auto`` feature subsets."""
    return RandomForestClassifier(
        labelCol=label,
        featuresCol=features,
        numTrees=num_trees,
        seed=seed,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="auto",
    )


def score_rows(model: RandomForestClassificationModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows: ``keep`` columns, ``prediction`` and ``score`` (the class-1 probability).

    A model that only saw class 0 has a one-element probability; its score is 0.0.
    """
    p = vector_as_array("probability")
    score = F.when(F.size(p) >= 2, F.element_at(p, 2)).otherwise(F.lit(0.0))
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"), score.cast("double").alias("score"))


def importance_frame(spark: SparkSession, model: RandomForestClassificationModel, features: list[str]) -> DataFrame:
    """Rows ``(rank, feature, importance)``, most important first; ties ordered by name."""
    values = model.featureImportances.toArray().tolist()
    ordered = sorted(zip(features, values), key=lambda fv: (-fv[1], fv[0]))
    schema = T.StructType(
        [
            T.StructField("rank", T.IntegerType(), False),
            T.StructField("feature", T.StringType(), False),
            T.StructField("importance", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(ordered)], schema)
