"""Cross-checks against independent implementations in Spark MLlib."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from trendmill.operators.explore import kernel_density
from trendmill.plans import evaluation, training


@pytest.fixture(scope="module")
def scored(spark, sf001):
    rows = evaluation.scored_rows(spark, sf001)
    return rows.withColumn("label", F.col("trend").cast("double")).withColumn(
        "raw", array_to_vector(F.array(1 - F.col("score"), F.col("score")))
    ).persist()


def test_auc_matches_mllib(spark, sf001, scored):
    ours = {r["run_id"]: r["auc"] for r in evaluation.roc_auc(spark, sf001).collect()}
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw", metricName="areaUnderROC", numBins=0)
    checked = 0
    for run, auc in ours.items():
        part = scored.where(F.col("run_id") == run)
        if part.select("label").distinct().count() < 2:
            assert auc is None
            continue
        assert auc == pytest.approx(ev.evaluate(part), abs=1e-12)
        checked += 1
    assert checked >= 5


def test_accuracy_and_weighted_scores_match_mllib(spark, sf001, scored):
    report = {(r["run_id"], r["class_name"]): r for r in evaluation.classification_report(spark, sf001).collect()}
    acc = {r["run_id"]: r["accuracy"] for r in evaluation.prediction_accuracy(spark, sf001).collect()}
    for run in acc:
        part = scored.where(F.col("run_id") == run)

        def mllib(metric):
            return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric).evaluate(part)

        assert acc[run] == pytest.approx(mllib("accuracy"), abs=1e-12)
        w = report[(run, "weighted avg")]
        assert w["precision"] == pytest.approx(mllib("weightedPrecision"), abs=1e-12)
        assert w["recall"] == pytest.approx(mllib("weightedRecall"), abs=1e-12)
        assert w["f1"] == pytest.approx(mllib("weightedFMeasure"), abs=1e-12)


def test_density_matches_mllib_kernel_density(spark, sf001):
    from pyspark.mllib.stat import KernelDensity

    df = training.features_table(spark, sf001)
    values = [r[0] for r in df.select("vote_average").collect() if r[0] is not None]
    ours = sorted(kernel_density(df, "vote_average").collect(), key=lambda r: r["idx"])
    n = len(values)
    mean = sum(values) / n
    h = (sum((v - mean) ** 2 for v in values) / (n - 1)) ** 0.5 * n ** -0.2
    kd = KernelDensity()
    kd.setSample(spark.sparkContext.parallelize(values, 4))
    kd.setBandwidth(h)
    theirs = kd.estimate([r["x"] for r in ours])
    for r, t in zip(ours, theirs):
        assert r["density"] == pytest.approx(float(t), rel=1e-9, abs=1e-12)
