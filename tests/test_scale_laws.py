"""Results that must hold at any size: wide vocabularies, other split seeds, NULL groups."""

from pyspark.sql import functions as F

from trendmill.operators.features import numbered_tokens
from trendmill.operators.metrics import descending_running_sums
from trendmill.operators.sampling import rebalance
from trendmill.plans import cleaning, training


def test_more_than_ten_thousand_tokens_are_numbered_in_order(spark):
    df = spark.range(10_001).select(F.format_string("t%05d, t%05d", "id", (F.col("id") * 7 % 10_001)).alias("genres"))
    rows = numbered_tokens(df).orderBy("idx").collect()
    assert [tuple(r) for r in rows] == [(i, f"t{i:05d}") for i in range(10_001)]


def test_threshold_ignores_test_rows_for_any_seed(spark, sf001):
    df = training.features_table(spark, sf001)
    split = training.with_split(df, seed=7)
    fitted = training.fit_labeler(split.where("split = 'train'")).getThreshold()
    changed = split.withColumn("profit", F.when(F.col("split") == "test", 1e12).otherwise(F.col("profit"))).drop("split")
    run = training.train_trend_model(changed, fit_on="train", seed=7, num_trees=2)
    assert run.threshold == fitted
    run.release()


def test_running_sums_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 0.9, 1), (None, 0.1, 1), ("a", 0.5, 1)], "run string, score double, pos int")
    rows = descending_running_sums(df, ["run"], "score", ["pos"]).collect()
    assert sorted((str(r["run"]), r["cum_pos"]) for r in rows) == [("None", 1), ("None", 2), ("a", 1)]


def test_rebalancing_reads_its_rows_once(spark):
    df = spark.range(300).select("id", (F.col("id") % 3 == 0).cast("int").alias("trend"))
    rows, report = rebalance(df)
    assert rows.where("trend = 0").count() == 200 and report["resampled"]
    assert rows._jdf.queryExecution().executedPlan().toString().count("Range") == 1


def test_rejected_texts_and_yearly_shares(spark, sf001):
    raw = cleaning.read_export(spark, sf001).select("revenue").where("revenue is not null")
    kept = cleaning.coerce_measures(spark, sf001).where("revenue is not null").count()
    rejected = cleaning.rejected_values(spark, sf001)
    assert rejected.where("column_name = 'revenue'").agg(F.sum("n")).first()[0] == raw.count() - kept
    shares = training.trend_by_genre_and_year(spark, sf001).where("genre = 'all'")
    rows = {r["year"]: r for r in shares.collect()}
    assert sum(r["n"] for r in rows.values()) == training.features_table(spark, sf001).count()
    for year, r in rows.items():
        before = rows.get(year - 1)
        assert (r["change"] is None) == (before is None)
        assert before is None or abs(r["change"] - (r["share"] - before["share"])) < 1e-12
