"""Reports without a plain-SQL form: checked by their laws, round trips and brute force."""

import pytest
from pyspark.sql import functions as F

from trendmill.plans import cleaning, exploration, training


@pytest.fixture(scope="module")
def run(spark, sf001):
    return training.train_trend_model(training.features_table(spark, sf001))


def test_raw_csv_round_trip_is_exact(spark, odd_dir):
    back = cleaning.raw_csv_roundtrip(spark, odd_dir)
    want = cleaning.read_raw_export(spark, odd_dir)
    assert back.schema == want.schema
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_features_csv_round_trip_keeps_values_and_types(spark, sf001):
    back = training.features_csv_roundtrip(spark, sf001)
    want = training.features_table(spark, sf001)
    assert [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in want.schema.fields]
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_approx_threshold_and_label_rule(spark, sf001):
    t = training.profit_threshold_approx(spark, sf001).first()["threshold"]
    profits = [r[0] for r in training.features_table(spark, sf001).select("profit").collect() if r[0] is not None]
    n = len(profits)
    lower = sum(1 for p in profits if p < t)
    upper = sum(1 for p in profits if p <= t)
    assert t in profits and lower <= n / 2 + 0.01 * n and upper >= n / 2 - 0.01 * n
    labels = training.label_trend_approx(spark, sf001).join(training.features_table(spark, sf001), "id")
    wrong = labels.where(F.col("trend") != F.when(F.col("profit") >= t, 1).otherwise(0)).count()
    assert wrong == 0


def test_approx_measure_medians_rank_error(spark, odd_dir):
    merged = cleaning.merged_records(spark, odd_dir)
    for r in cleaning.approx_measure_medians(spark, odd_dir).collect():
        vals = [x[0] for x in merged.select(r["column_name"]).collect() if x[0] is not None]
        n, m = len(vals), r["median_value"]
        assert m in vals
        assert sum(v < m for v in vals) <= n / 2 + 0.01 * n and sum(v <= m for v in vals) >= n / 2 - 0.01 * n


def test_split_is_layout_independent(spark, sf001):
    df = training.features_table(spark, sf001)
    a = training.train_test_split(spark, sf001)
    from trendmill.operators.sampling import split_label

    b = df.repartition(7).select("id", split_label("id").alias("split"))
    assert a.exceptAll(b).count() == 0


def test_forest_laws(spark, sf001, run):
    preds = run.predictions.collect()
    test_ids = {r["id"] for r in training.train_test_split(spark, sf001).where("split = 'test'").collect()}
    assert sorted(r["id"] for r in preds) == sorted(test_ids)
    for r in preds:
        assert 0.0 <= r["score"] <= 1.0
        assert (r["prediction"] == 1.0) == (r["score"] > 0.5)
    imp = training.importance_frame(spark, run.forest, run.features).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert [r["rank"] for r in imp] == list(range(1, len(run.features) + 1))


def test_metrics_rows_and_sizes(spark, sf001, run):
    metrics = {r["metric"]: r["value"] for r in training.hold_out_metrics(run).collect()}
    assert list(metrics) == list(training.METRIC_ORDER)
    balanced = training.rebalance_training_rows(spark, sf001).count()
    assert metrics["n_train"] == balanced
    assert metrics["n_test"] == training.train_test_split(spark, sf001).where("split = 'test'").count()
    for m in ("accuracy", "auc", "precision_0", "recall_1"):
        assert 0.0 <= metrics[m] <= 1.0
    assert metrics["auc"] > 0.5


def test_saved_model_scores_identically(spark, sf001):
    rows = training.saved_model_rescore(spark, sf001).collect()
    assert rows and all(r["score_before"] == r["score_after"] and r["prediction_before"] == r["prediction_after"] for r in rows)


def test_rebalancing_raises_on_empty_class(spark):
    from trendmill.operators.sampling import rebalance

    df = spark.createDataFrame([(1, 1), (2, 1)], "id bigint, trend int")
    with pytest.raises(ValueError):
        rebalance(df)


def test_minority_rebalance_keeps_rows_when_class_one_is_larger(spark, sf001):
    run = training.train_trend_model(training.features_table(spark, sf001), only_if_minority=True, num_trees=5)
    assert run.class_sizes["resampled"] is False
    assert run.class_sizes["n0_after"] + run.class_sizes["n1_after"] == run.train.count()


def test_legacy_cleaning_uses_main_medians(spark, sf001):
    out = cleaning.apply_fitted_cleaning_to_legacy(spark, sf001)
    assert out.columns == ["id", "vote_average", "vote_count", "release_date", "revenue", "runtime", "popularity", "video", "year", "month"]
    meds = dict(cleaning.measure_medians(spark, sf001).collect())
    legacy = cleaning.merged_records(spark, sf001, "legacy_film_rows").where("release_date IS NOT NULL")
    gaps = legacy.where("runtime IS NULL").count()
    assert out.where(F.col("runtime") == meds["runtime"]).count() >= gaps
    assert out.count() == legacy.count()


def test_cleaning_audit_counts(spark, sf001):
    audit = {r["stage"]: r for r in cleaning.cleaning_audit(spark, sf001).collect()}
    merged = cleaning.merged_records(spark, sf001)
    assert audit["dedup"]["n_rows"] == merged.count()
    assert audit["drop_undated"]["n_rows"] == merged.where("release_date IS NOT NULL").count()
    vocab = cleaning.genre_vocabulary(spark, sf001).count()
    assert audit["features"]["n_columns"] == 10 + vocab


def test_cleaned_vote_histogram_covers_all_cleaned_records(spark, sf001):
    hist = cleaning.cleaned_vote_histogram(spark, sf001).collect()
    assert len(hist) == 30
    assert sum(r["n"] for r in hist) == cleaning.drop_undated_rows(spark, sf001).count()


def test_explore_sample_charts(spark, sf001):
    rows = exploration.explore_feature_sample(spark, sf001).collect()
    charts = {}
    for r in rows:
        charts.setdefault(r["chart"], []).append(r)
    sample = exploration.bernoulli_sample_films(spark, sf001).count()
    assert len(charts["scatter"]) == sample
    assert sum(r["y"] for r in charts["histogram"]) == sample
    assert len(charts["genre"]) == 19


def test_genre_tokens_case_sensitive_columns(spark):
    from trendmill.operators.features import GenreEncoder

    # Invented genre texts with case variants and a dotted token.
    df = spark.createDataFrame([(1, "Drama, drama"), (2, "a.b, rare"), (3, None)], "id bigint, genres string")
    model = GenreEncoder().fit(df)
    out = model.transform(df)
    assert model.getVocabulary() == ["Drama", "a.b", "drama", "rare"]
    assert len(set(c.lower() for c in out.columns)) == len(out.columns)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, 0, 1, 0), (2, 0, 1, 0, 1), (3, 0, 0, 0, 0)]


def test_writes_never_replace_a_callers_path(spark, scratch):
    from trendmill.sources.csv import write_csv

    df = spark.createDataFrame([(1, "a")], "id bigint, t string")
    path = scratch + "/out"
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df, path, mode="overwrite")
