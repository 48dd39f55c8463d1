"""Small hand-made inputs with known answers for cleaning, rare folding, metrics and charts."""

import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmill.operators import metrics as M
from trendmill.operators.explore import histogram, kernel_density
from trendmill.plans.cleaning import CatalogCleaner, CatalogCleanerModel, clean_export
from trendmill.plans.training import fit_folder, fit_labeler
from trendmill.sources.csv import read_raw_csv

# Invented film rows: a multi-line quoted overview, a copy written with 1e3,
# bad numbers, an impossible date and untidy genre tokens.
F1_CSV = (
    "id,title,vote_average,vote_count,release_date,revenue,runtime,budget,overview,popularity,genres\n"
    '1,Alpha,8.0,100,2010-07-15,1000,120,400,"two\nlines, ""quoted"", here",10.5,"Action, Science Fiction"\n'
    '2,Alpha again,8,100,2010-07-15,1e3,120,400,x,10.5,"Action, Science Fiction"\n'
    "3,Beta,6.0,50,1999-12-31,,91,100,x,2.5,Drama\n"
    "4,Gamma,abc,10,2020-02-29,0,NA,0,x,0.5,N/A\n"
    "5,Delta,7.0,20,2021-02-30,5000,100,300,x,1.5,Western\n"
    '6,Epsilon,5.0,,2001-01-01,200,80,500,x,3.5," Drama ,,Action, Drama"\n'
)
F1_COLUMNS = F1_CSV.split("\n", 1)[0].split(",")


def _f1(spark, scratch):
    path = os.path.join(scratch, "f1.csv")
    with open(path, "w") as f:
        f.write(F1_CSV)
    schema = T.StructType([T.StructField("id", T.LongType())] + [T.StructField(c, T.StringType()) for c in F1_COLUMNS[1:]])
    return read_raw_csv(spark, path, schema)


def test_f1_multiline_csv_reads_six_rows(spark, scratch):
    raw = _f1(spark, scratch)
    rows = raw.orderBy("id").collect()
    assert len(rows) == 6
    assert rows[0]["overview"] == 'two\nlines, "quoted", here'
    assert rows[3]["genres"] is None and rows[3]["runtime"] is None


def test_f1_cleaning_and_label(spark, scratch):
    cleaned, model = clean_export(_f1(spark, scratch))
    meds = model.medians()
    assert meds["vote_average"] == 6.5 and meds["vote_count"] == 35 and meds["revenue"] == 600 and meds["runtime"] == 95.5
    assert model.getOrDefault(model.vocabulary) == ["Action", "Drama", "Science Fiction"]
    labeler = fit_labeler(cleaned)
    assert labeler.getThreshold() == 0.0
    got = {
        r["id"]: r
        for r in labeler.transform(cleaned).collect()
    }
    assert sorted(got) == [1, 3, 4, 6]
    want = {
        1: (8.0, 100.0, 1000.0, 120.0, 2010, 7, 600.0, 1, 0, 1, 1),
        3: (6.0, 50.0, 600.0, 91.0, 1999, 12, 500.0, 0, 1, 0, 1),
        4: (6.5, 10.0, 0.0, 95.5, 2020, 2, 0.0, 0, 0, 0, 1),
        6: (5.0, 35.0, 200.0, 80.0, 2001, 1, -300.0, 1, 1, 0, 0),
    }
    cols = ["vote_average", "vote_count", "revenue", "runtime", "year", "month", "profit", "genre_Action", "genre_Drama", "genre_Science Fiction", "trend"]
    for i, w in want.items():
        assert tuple(got[i][c] for c in cols) == w


def test_cleaning_state_round_trip(spark, scratch):
    raw = _f1(spark, scratch)
    model = CatalogCleaner().fit(raw)
    path = os.path.join(scratch, "state")
    model.write().overwrite().save(path)
    again = CatalogCleanerModel.load(path)
    assert again.medians() == model.medians()
    a = sorted(map(tuple, model.transform(raw).collect()))
    b = sorted(map(tuple, again.transform(raw).collect()))
    assert a == b


def test_absent_columns_are_skipped_and_unknown_pass_through(spark):
    raw = spark.createDataFrame(
        [(1, "5.0", "2001-01-01", "True"), (2, None, "2002-02-02", "False"), (3, "5.0", "2001-01-01", "True")],
        "id bigint, vote_average string, release_date string, video string",
    )
    cleaned, model = clean_export(raw)
    rows = sorted(cleaned.collect())
    assert cleaned.columns == ["id", "vote_average", "release_date", "video", "year", "month"]
    assert [(r["id"], r["vote_average"], r["video"]) for r in rows] == [(1, 5.0, "True"), (2, 5.0, "False")]


def test_f2_rare_categories(spark):
    rows = []
    for i in range(40):
        rows.append((i, int(i < 20), int(i < 2), int(i == 0), int(i == 0), int(i == 39)))
    df = spark.createDataFrame(rows, "id bigint, genre_A int, genre_B int, genre_C int, genre_D int, genre_E int")
    folder = fit_folder(df)
    assert folder.getRareCols() == ["genre_C", "genre_D", "genre_E"]
    assert folder.feature_layout(()) == ["genre_A", "genre_B", "genre_rare"]
    out = folder.transform(df)
    assert sorted(r["id"] for r in out.where("genre_rare = 1").collect()) == [0, 39]
    assert "genre_C" in out.columns


def test_f2_nothing_rare_adds_no_column(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(10)], "id bigint, genre_A int")
    folder = fit_folder(df)
    assert folder.getRareCols() == [] and folder.transform(df).columns == ["id", "genre_A"]


F3 = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (1, 0.6), (0, 0.45), (1, 0.4), (0, 0.3), (0, 0.2), (1, 0.1)]


def _f3(spark):
    df = spark.createDataFrame(F3, "trend int, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("double")).withColumn("run_id", F.lit("r"))


def test_f3_metrics(spark):
    df = _f3(spark)
    acc = M.accuracy(df, ["run_id"]).first()
    assert acc["n"] == 10 and acc["accuracy"] == pytest.approx(0.7)
    assert M.roc_auc(df, ["run_id"]).first()["auc"] == pytest.approx(35 / 48)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in M.confusion_cells(df, ["run_id"]).collect()}
    assert cells == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 4}
    rep = {r["class_name"]: r for r in M.class_report(M.confusion_cells(df, ["run_id"]), ["run_id"]).collect()}
    assert rep["0"]["precision"] == pytest.approx(0.6) and rep["0"]["recall"] == pytest.approx(0.75)
    assert rep["1"]["f1"] == pytest.approx(0.727273, abs=1e-6)
    assert rep["macro avg"]["f1"] == pytest.approx(0.696970, abs=1e-6) and rep["macro avg"]["support"] == 10
    assert rep["weighted avg"]["precision"] == pytest.approx(0.72) and rep["weighted avg"]["f1"] == pytest.approx(0.703030, abs=1e-6)


def test_f3_roc_thinning(spark):
    curve = sorted(M.roc_curve(_f3(spark), ["run_id"]).collect(), key=lambda r: r["point"])
    assert [r["threshold"] for r in curve] == [None, 0.9, 0.7, 0.6, 0.45, 0.4, 0.2, 0.1]
    assert [(round(r["fpr"] * 4), round(r["tpr"] * 6)) for r in curve] == [(0, 0), (0, 1), (0, 3), (1, 4), (2, 4), (2, 5), (4, 5), (4, 6)]


def test_metrics_edge_cases(spark):
    # One class only: AUC is NULL; a never-predicted class has precision 0 and its cells exist.
    df = spark.createDataFrame([(1, 0.0, 0.2, "a"), (1, 0.0, 0.3, "a")], "trend int, prediction double, score double, run_id string")
    assert M.roc_auc(df, ["run_id"]).first()["auc"] is None
    cells = sorted((r["actual"], r["predicted"], r["n"]) for r in M.confusion_cells(df, ["run_id"]).collect())
    assert cells == [(0, 0, 0), (0, 1, 0), (1, 0, 2), (1, 1, 0)]
    rep = {r["class_name"]: r for r in M.class_report(M.confusion_cells(df, ["run_id"]), ["run_id"]).collect()}
    assert rep["0"]["precision"] == 0.0


def test_f4_histogram_and_density(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 2.5, 5.0, 5.0, 7.5, 10.0)], "x double")
    hist = {r["bin"]: r["n"] for r in histogram(df, "x").collect()}
    assert len(hist) == 30 and sum(hist.values()) == 6
    assert {b: n for b, n in hist.items() if n} == {0: 1, 7: 1, 15: 2, 22: 1, 29: 1}
    dens = {r["idx"]: r for r in kernel_density(df, "x").collect()}
    assert len(dens) == 200
    assert dens[0]["density"] == pytest.approx(0.050261, abs=1e-6)
    assert dens[199]["density"] == pytest.approx(0.050261, abs=1e-6)
    h = math.sqrt(sum((x - 5.0) ** 2 for x in (0.0, 2.5, 5.0, 5.0, 7.5, 10.0)) / 5) * 6 ** -0.2
    assert h == pytest.approx(2.470727, abs=1e-6)


def test_histogram_constant_column_and_no_density(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = sorted(histogram(df, "x").collect())
    assert rows[0]["lo"] == 2.5 and rows[-1]["hi"] == pytest.approx(3.5) and sum(r["n"] for r in rows) == 2
    assert kernel_density(df, "x").count() == 0


def test_histogram_matches_numpy(spark):
    import numpy as np

    vals = [round(x / 10, 1) for x in range(10, 101)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r["n"] for r in sorted(histogram(df, "x").collect())]
    want, _ = np.histogram(vals, bins=30)
    assert got == list(want)


def test_density_resolution_close_to_exact(spark):
    import random

    rnd = random.Random(5)
    df = spark.createDataFrame([(rnd.gauss(5, 2),) for _ in range(3000)], "x double")
    exact = {r["idx"]: r["density"] for r in kernel_density(df, "x").collect()}
    rounded = {r["idx"]: r["density"] for r in kernel_density(df, "x", resolution=1e-4).collect()}
    assert max(abs(exact[i] - rounded[i]) for i in exact) < 1e-4


def test_running_sums_with_scores_outside_unit_range(spark):
    rows = [("g", float(s), 1) for s in (-50, -3, 0, 7, 7.5, 120)]
    df = spark.createDataFrame(rows, "g string, score double, c int")
    for borders in ([], [0.5], [-50.0, -3.0, 7.25, 120.0], None):
        out = sorted(M.descending_running_sums(df, ["g"], "score", ["c"], borders=borders, index="i").collect(), key=lambda r: r["i"])
        assert [r["score"] for r in out] == [120.0, 7.5, 7.0, 0.0, -3.0, -50.0]
        assert [r["cum_c"] for r in out] == [1, 2, 3, 4, 5, 6]


def test_empty_inputs(spark):
    from trendmill.operators.features import category_prevalence
    from trendmill.operators.quantiles import approx_medians, exact_medians
    from trendmill.plans.evaluation import evaluate_runs

    feats = spark.createDataFrame([], "id bigint, vote_average double, profit double, genre_a int, genre_b int")
    assert exact_medians(feats, ["vote_average", "profit"]) == {"vote_average": None, "profit": None}
    assert approx_medians(feats, ["profit"]) == {"profit": None}
    assert histogram(feats, "vote_average").count() == 0
    assert kernel_density(feats, "vote_average").count() == 0
    prev = category_prevalence(feats, ["genre_a", "genre_b"]).collect()
    assert [(r["genre"], r["n"], r["ratio"]) for r in prev] == [("genre_a", 0, None), ("genre_b", 0, None)]
    with pytest.raises(ValueError):
        fit_labeler(feats)
    scores = spark.createDataFrame([], "run_id string, trend int, prediction double, score double")
    assert evaluate_runs(scores).count() == 0
    assert M.roc_curve(scores, ["run_id"]).count() == 0
