"""The path from CSV to an evaluated forest, predictions for other tables, and genre columns."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from trendmill.operators.features import encode_sparse, indicator_names
from trendmill.plans import cleaning, training
from trendmill.session import current_version, fresh_path, publish
from trendmill.sources.csv import read_typed_csv, write_csv


@pytest.fixture(scope="module")
def run(spark, sf001):
    return training.train_trend_model(training.features_table(spark, sf001), num_trees=8)


def test_holdout_report_follows_from_its_matrix(spark, sf001):
    values = {(r["part"], r["item"], r["measure"]): r["value"] for r in training.forest_holdout_report(spark, sf001).collect()}
    test = training.label_trend(spark, sf001).join(training.train_test_split(spark, sf001).where("split = 'test'"), "id")
    sizes = {r["trend"]: r["count"] for r in test.groupBy("trend").count().collect()}
    cells = {item: v for (part, item, _), v in values.items() if part == "matrix"}
    for k in (0, 1):
        assert cells[f"{k},0"] + cells[f"{k},1"] == sizes[k] == values["report", str(k), "support"]
        assert abs(values["report", str(k), "recall"] - cells[f"{k},{k}"] / sizes[k]) < 1e-12
    assert abs(values["total", "all", "accuracy"] - (cells["0,0"] + cells["1,1"]) / sum(sizes.values())) < 1e-12
    points = sorted(int(item) for part, item, measure in values if part == "curve" and measure == "fpr")
    curve = [(values["curve", str(i), "fpr"], values["curve", str(i), "tpr"]) for i in points]
    assert curve[0] == (0, 0) and curve[-1] == (1, 1) and curve == sorted(curve)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(curve, curve[1:]))
    assert abs(area - values["total", "all", "auc"]) < 1e-9


def test_class_sizes_agree_with_the_reports(spark, sf001):
    rows = {(r["job"], r["trend"]): r for r in training.trend_forest_class_sizes(spark, sf001).collect()}
    before = {r["trend"]: r["n"] for r in training.class_balance(spark, sf001).collect()}
    after = {r["trend"]: r["n"] for r in training.rebalanced_class_balance(spark, sf001).collect()}
    assert len(rows) == 8
    for k in (0, 1):
        row = rows["train_trend_forest", k]
        assert (row["n_before"], row["n_after"], row["resampled"]) == (before[k], after[k], True)
        unchanged = rows["train_trend_forest_minority_rebalance", k]
        assert unchanged["n_before"] == unchanged["n_after"] and not unchanged["resampled"]


def test_csv_path_keeps_rows_and_replaces_its_output(spark, sf001, scratch):
    for _ in range(2):
        metrics = {r["metric"]: r["value"] for r in training.csv_export_to_trend_forest(spark, sf001, scratch).collect()}
    assert set(metrics) == {*training.METRIC_ORDER, "threshold"}
    table = spark.read.option("header", True).option("inferSchema", True).csv(current_version(spark, f"{scratch}/cleaned_films"))
    dated = cleaning.drop_undated_rows(spark, sf001)
    assert table.count() == dated.count()
    test = dated.select(training.split_label("id").alias("split")).where("split = 'test'").count()
    assert metrics["n_test"] == test
    profits = [r[0] for r in table.select("profit").collect()]
    n, t = len(profits), metrics["threshold"]
    assert t in profits and sum(p < t for p in profits) <= 0.51 * n and sum(p <= t for p in profits) >= 0.49 * n


def test_a_new_version_takes_over_when_complete(spark, scratch):
    table = spark.createDataFrame([(1, "a")], "id long, t string")
    first = publish(table, f"{scratch}/t", write_csv)
    assert current_version(spark, f"{scratch}/t") == first

    def broken(df, path):
        write_csv(df.limit(0), f"{path}/part")
        raise RuntimeError("stopped half way")

    with pytest.raises(RuntimeError):
        publish(table, f"{scratch}/t", broken)
    assert current_version(spark, f"{scratch}/t") == first
    second = publish(table.union(table), f"{scratch}/t", write_csv)
    assert second != first and read_typed_csv(spark, current_version(spark, f"{scratch}/t")).count() == 2
    with pytest.raises(FileNotFoundError):
        current_version(spark, f"{scratch}/none")


def test_catalog_scores_depend_on_features_alone(spark, run):
    # Invented films: the same genres in other case, order and number, with unknown ones between.
    rows = [
        (1, 7.0, 90.0, 100.0, "Science Fiction, Drama"),
        (2, 7.0, 90.0, 100.0, "drama,SCIENCE FICTION , Drama, Unheard Of"),
        (3, 7.0, 90.0, 100.0, None),
        (4, 7.0, 90.0, 100.0, "Unheard Of"),
        (5, None, 90.0, 100.0, "Drama"),
    ]
    path = fresh_path(spark, "scorer")
    training.catalog_scorer(run).write().save(path)
    films = spark.createDataFrame(rows, "id long, vote_average double, vote_count double, runtime double, genres string")
    scorer = PipelineModel.load(path)
    found = {r["id"]: (r["score"], r["prediction"]) for r in training.score_catalog(films, scorer).collect()}
    assert found[1] == found[2] and found[3] == found[4] and found[5] == (None, None)
    assert all(p == float(s > 0.5) for s, p in (found[1], found[3]))
    flags = scorer.stages[0].transform(films).where("id = 2").first()
    assert flags["genre_science_fiction"] == flags["genre_drama"] == 1 and flags["genre_war"] == 0


def test_known_films_score_as_in_the_feature_table(spark, sf001, run):
    table = training.features_table(spark, sf001)
    genres = [c for c in table.columns if c.startswith("genre_")]
    texts = F.concat_ws(", ", *[F.when(F.col(c) == 1, F.initcap(F.regexp_replace(F.lit(c.removeprefix("genre_")), "_", " "))) for c in genres])
    as_catalog = table.select("id", "vote_average", "vote_count", "runtime", texts.alias("genres"))
    scores = {r["id"]: r["score"] for r in training.score_catalog(as_catalog, training.catalog_scorer(run)).collect()}
    known = {r["id"]: r["score"] for r in run.predictions.collect()}
    assert len(scores) == table.count() and all(scores[i] == score for i, score in known.items())


def test_indicator_names_keep_the_exact_token():
    tokens = ["Drama", "Rare", "Sci.Fi", "a_2", "A", "a", "drama", "x`y=z;(1)"]
    names = indicator_names(tokens)
    assert names[0] == "genre_Drama" and names[2:5] == ["genre_Sci.Fi", "genre_a_2", "genre_A"] and names[7] == "genre_x`y=z;(1)"
    assert len({n.lower() for n in names} | {"genre_rare"}) == len(tokens) + 1
    assert all(n.startswith(f"genre_{t}") for n, t in zip(names, tokens))


def test_films_with_unusual_tokens_are_cleaned_written_and_trained_on(spark, scratch):
    tokens = ["Sci.Fi", "x`y=z;(1)", "drama", "Drama", "rare"]
    rows = [(i, str(i % 9), str(i), "2001-02-03", str(i * i % 70), "90", "5", "1", ", ".join(tokens[: i % 6])) for i in range(120)]
    raw = spark.createDataFrame(rows, "id long, vote_average string, vote_count string, release_date string, revenue string, runtime string, budget string, popularity string, genres string")
    cleaned, _ = cleaning.clean_export(raw, f"{scratch}/cleaned")
    assert cleaned.columns[-5:] == ["genre_Drama", "genre_Sci.Fi", "genre_drama_2", "genre_rare_2", "genre_x`y=z;(1)"]
    run = training.train_trend_model(cleaned, num_trees=2)
    assert "genre_Sci.Fi" in run.features
    run.release()


def test_a_wide_vocabulary_fits_one_sparse_column(spark):
    df = spark.range(100_000).select("id", F.format_string("t%06d, common, common", "id").alias("genres"))
    encoded, tokens = encode_sparse(df)
    assert len(tokens) == 100_001 and tokens[0] == "common" and len(encoded.columns) == 3
    row = encoded.where("id = 77").first()["genre_vector"]
    assert sorted(tokens[i] for i in row.indices) == ["common", "t000077"] and set(row.values) == {1.0}
