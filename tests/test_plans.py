"""Plan checks: work stays in the JVM, windows never span a whole input group, scans read only what is used."""

import re

import pytest

from trendmill.plans import cleaning, evaluation, exploration, training

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    cleaning.genre_totals_after_cleaning,
    cleaning.dedup_film_rows,
    cleaning.split_genre_tokens,
    cleaning.coerce_measures,
    training.label_trend,
    training.assemble_feature_vector,
    training.rebalance_training_rows,
    evaluation.roc_curve,
    evaluation.cumulative_score_counts,
    evaluation.evaluate_scored_runs,
    exploration.measure_histograms,
    exploration.vote_average_density,
    exploration.explore_feature_sample,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("query", [evaluation.roc_curve, evaluation.cumulative_score_counts, evaluation.roc_auc], ids=lambda q: q.__name__)
def test_score_windows_are_bucketed(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        spec = line.split("], [", 1)[1] if "], [" in line else ""
        partition_keys = spec.split("]", 1)[0]
        assert "run_id" in partition_keys, line
    # Running sums within a run always carry the score bucket as a key.
    assert any("__b" in line.split("], [", 1)[1].split("]", 1)[0] for line in windows if "], [" in line)


def test_scan_reads_only_used_columns(spark, sf001):
    df = cleaning.coerce_release_dates(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema == "id:bigint,release_date:string"
