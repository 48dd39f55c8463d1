"""Metrics that start from one table of outcome counts, and the comparison of runs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from trendmill.operators import metrics as M
from trendmill.plans import evaluation

SCORES = "run_id string, id long, trend int, prediction double, score double"


def made_up_scores(n=3000):
    """Scores of which nine in ten lie within 0.001 of each other."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        score = 0.5 + rng.random() / 1000 if i % 10 else rng.random()
        rows.append((rng.choice("ab"), i, int(rng.random() < score), float(score > 0.5), score))
    return rows


def test_crowded_scores_are_spread_over_ranges(spark, monkeypatch):
    counts = spark.createDataFrame(made_up_scores(), SCORES)
    borders = M.range_borders(counts, "score", range_rows=60)
    sizes = [r["count"] for r in M._with_range(counts, "score", borders).groupBy("__b").count().collect()]
    assert len(sizes) > 40 and max(sizes) < 0.04 * counts.count()


def test_metrics_do_not_depend_on_ranges(spark, monkeypatch):
    df = spark.createDataFrame(made_up_scores(400), SCORES)
    found = []
    for range_rows in (M.RANGE_ROWS, 7):
        monkeypatch.setattr(M.range_borders, "__defaults__", (range_rows,))
        found.append([sorted(map(str, report.collect())) for report in (M.roc_curve(df, ["run_id"]), M.cumulative_counts(df, ["run_id"]), M.roc_auc(df, ["run_id"]))])
    assert found[0] == found[1]


def test_scored_rows_are_read_once(spark, sf001, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    scored = evaluation.scored_rows(spark, sf001)
    watched = scored.mapInArrow(counted, scored.schema)
    report = {(r["run_id"], r["metric"]): r["value"] for r in evaluation.evaluate_runs(watched).collect()}
    assert read.value == scored.count() == sum(v for (_, metric), v in report.items() if metric == "n")


@pytest.mark.parametrize("repeats", [1, 3])
def test_runs_compare_as_by_brute_force(spark, repeats):
    rng = random.Random(9)
    runs = {run: {i: rng.random() < 0.6 for i in rng.sample(range(80), 40)} for run in ("b", "a", "é", "Z")}
    runs["alone"] = {1000: True}
    rows = [(run, i, 1, float(ok), 0.5) for run, films in runs.items() for i, ok in films.items()] * repeats
    expected = []
    for a, b in combinations(sorted(runs), 2):
        both = [(runs[a][i], runs[b][i]) for i in runs[a].keys() & runs[b].keys()]
        expected.append((a, b, len(both), *(both.count(case) for case in ((True, True), (True, False), (False, True), (False, False)))))
    found = M.paired_outcomes(spark.createDataFrame(rows, SCORES)).collect()
    assert sorted(map(tuple, found)) == expected


def test_no_runs_give_no_pairs(spark):
    assert M.paired_outcomes(spark.createDataFrame([], SCORES)).count() == 0
    one = spark.createDataFrame([("a", 1, 1, 1.0, 0.5)], SCORES)
    assert M.paired_outcomes(one).count() == 0
    assert evaluation.evaluate_runs(one).where(F.col("metric") == "auc").first()["value"] is None
