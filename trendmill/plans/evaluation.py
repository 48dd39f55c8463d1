"""Evaluation of scoring runs: every metric of every run, from the scored rows alone.

``film_scores`` holds the scored hold-out rows of several model runs
(``run_id``, ``id``, actual ``trend``, ``prediction`` and the ``probability``
list).  Every row counts, repeats included: a run re-appended after a stop is
evaluated as stored.

Each function taking ``(spark, data_dir)`` reads ``film_scores`` from
``data_dir`` and returns one report, per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators import metrics as M
from trendmill.sources.catalog import read_table

RUN = ["run_id"]
LABEL = "trend"


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with the class-1 score taken from the probability list."""
    scores = read_table(spark, data_dir, "film_scores")
    return scores.select("run_id", "id", LABEL, "prediction", M.positive_score("probability").alias("score"))


def positive_class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored row's class-1 probability (0.0 for a one-element probability list)."""
    return scored_rows(spark, data_dir).select("run_id", "id", "score")


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and accuracy of each run."""
    return M.accuracy(scored_rows(spark, data_dir), RUN, LABEL, "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-versus-predicted counts of each run, empty cells included."""
    return M.confusion_cells(scored_rows(spark, data_dir), RUN, LABEL, "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of each run, with macro and weighted averages."""
    return M.classification_report(scored_rows(spark, data_dir), RUN, LABEL, "prediction")


def cumulative_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and distinct score: rows at that score and rows at or above it, by class."""
    return M.cumulative_counts(scored_rows(spark, data_dir), RUN, LABEL, "score")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thinned ROC curve of each run."""
    return M.roc_curve(scored_rows(spark, data_dir), RUN, LABEL, "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each run (NULL with one class)."""
    return M.roc_auc(scored_rows(spark, data_dir), RUN, LABEL, "score")


def evaluate_runs(scored: DataFrame, group: list[str] = RUN) -> DataFrame:
    """Rows ``(*group, metric, value)``: n, accuracy, auc, per-class precision/recall/F1, macro and weighted F1.

    The scored rows are read once, to count their outcomes.
    """
    return metrics_from_counts(M.outcome_counts(scored, group, LABEL, "prediction", "score"), group)


def metrics_from_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    """The metrics of ``evaluate_runs`` from counted outcomes."""
    lists = M.cell_lists(counts, group, LABEL, "prediction", weight="n")
    hits = "aggregate(cells, struct(0L AS n, 0L AS hits), (acc, c) -> struct(acc.n + c.n AS n, acc.hits + if(c.actual = c.predicted, c.n, 0L) AS hits))"
    sizes = lists.select(*group, F.expr(hits).alias("s")).select(*group, F.col("s.n").alias("n"), (F.col("s.hits") / F.col("s.n")).alias("accuracy"))
    auc = M.auc_from_counts(M.score_counts(counts, group, LABEL, "score", weight="n"), group)
    pivoted = M.report_from_lists(lists, group).groupBy(*group).agg(
        *[F.max(F.when(F.col("class_name") == c, F.col(m))).alias(f"{m}_{c}") for c in ("0", "1") for m in ("precision", "recall", "f1")],
        F.max(F.when(F.col("class_name") == "macro avg", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("class_name") == "weighted avg", F.col("f1"))).alias("weighted_f1"),
    )
    wide = sizes.join(auc, group, "left").join(pivoted, group, "left")
    metrics = ["n", "accuracy", "auc", "precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1", "macro_f1", "weighted_f1"]
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return wide.select(*group, stacked.alias("m")).select(*group, "m.metric", "m.value")


def evaluate_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of every run in one report."""
    return evaluate_runs(scored_rows(spark, data_dir))


def compare_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two runs on the films both scored: how often one is right where the other is wrong."""
    return M.paired_outcomes(read_table(spark, data_dir, "film_scores"))


# ---------------------------------------------------------------- reference SQL
#
# The reports above restated in plain SQL (DuckDB dialect, tables registered as
# views under their names), used as independent checks of the Spark jobs.

_SCORED = "SELECT run_id, id, trend, prediction, CASE WHEN len(probability) >= 2 THEN probability[2] ELSE 0.0 END AS score FROM film_scores"

POSITIVE_CLASS_PROBABILITY_SQL = f"SELECT run_id, id, score FROM ({_SCORED})"

PREDICTION_ACCURACY_SQL = "SELECT run_id, count(*) AS n, avg(CASE WHEN prediction = trend THEN 1.0 ELSE 0.0 END) AS accuracy FROM film_scores GROUP BY run_id"

CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT run_id, CAST(trend AS INTEGER) AS a, CAST(prediction AS INTEGER) AS p FROM film_scores),
cls AS (SELECT run_id, a AS c FROM s UNION SELECT run_id, p FROM s),
cnt AS (SELECT run_id, a, p, count(*) AS n FROM s GROUP BY run_id, a, p)
SELECT x.run_id, x.c AS actual, y.c AS predicted, coalesce(cnt.n, 0) AS n
FROM cls x JOIN cls y ON x.run_id = y.run_id
LEFT JOIN cnt ON cnt.run_id = x.run_id AND cnt.a = x.c AND cnt.p = y.c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cells AS ({CONFUSION_MATRIX_SQL}),
per AS (
  SELECT run_id, actual AS c,
         sum(n) FILTER (WHERE predicted = actual) AS tp,
         sum(n) AS support
  FROM cells GROUP BY run_id, actual),
pred AS (SELECT run_id, predicted AS c, sum(n) AS pn FROM cells GROUP BY run_id, predicted),
m AS (
  SELECT per.run_id, CAST(per.c AS VARCHAR) AS class_name,
         CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
         CASE WHEN tp + pn + support = 0 THEN 0.0 ELSE 2 * tp / (pn + support) END AS f1,
         CAST(support AS BIGINT) AS support
  FROM per JOIN pred ON per.run_id = pred.run_id AND per.c = pred.c)
SELECT * FROM m
UNION ALL SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM m GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg',
  sum(precision * support) / sum(support), sum(recall * support) / sum(support), sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT)
FROM m GROUP BY run_id
"""

CUMULATIVE_SCORE_COUNTS_SQL = f"""
WITH c AS (SELECT run_id, score, count(*) FILTER (WHERE trend = 1) AS pos, count(*) FILTER (WHERE trend = 0) AS neg FROM ({_SCORED}) GROUP BY run_id, score)
SELECT run_id, score, pos, neg,
  CAST(sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS tp,
  CAST(sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fp
FROM c
"""

ROC_AUC_SQL = f"""
SELECT run_id, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                    ELSE sum(CAST(neg AS DOUBLE) * (2 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM ({CUMULATIVE_SCORE_COUNTS_SQL}) GROUP BY run_id
"""

ROC_CURVE_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS i,
         count(*) OVER (PARTITION BY run_id) AS m,
         lead(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS npos,
         lead(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS nneg,
         sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
  FROM ({CUMULATIVE_SCORE_COUNTS_SQL})),
kept AS (SELECT * FROM c WHERE i = 1 OR i = m OR NOT (pos = npos AND neg = nneg))
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS INTEGER) AS point, score AS threshold,
       CASE WHEN N = 0 THEN NULL ELSE fp / N END AS fpr, CASE WHEN P = 0 THEN NULL ELSE tp / P END AS tpr
FROM kept
UNION ALL
SELECT DISTINCT run_id, 0, NULL, CASE WHEN N = 0 THEN NULL ELSE 0.0 END, CASE WHEN P = 0 THEN NULL ELSE 0.0 END FROM c
"""

_METRICS = ("n", "accuracy", "auc", "precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1", "macro_f1", "weighted_f1")
_METRIC_ROWS = ", ".join(f"('{m}')" for m in _METRICS)
_METRIC_CASES = " ".join(f"WHEN '{m}' THEN CAST({m} AS DOUBLE)" for m in _METRICS)

EVALUATE_SCORED_RUNS_SQL = f"""
WITH acc AS ({PREDICTION_ACCURACY_SQL}), auc AS ({ROC_AUC_SQL}), rep AS ({CLASSIFICATION_REPORT_SQL}),
w AS (
  SELECT acc.run_id, CAST(acc.n AS DOUBLE) AS n, acc.accuracy, auc.auc,
    (SELECT precision FROM rep WHERE rep.run_id = acc.run_id AND class_name = '0') AS precision_0,
    (SELECT recall FROM rep WHERE rep.run_id = acc.run_id AND class_name = '0') AS recall_0,
    (SELECT f1 FROM rep WHERE rep.run_id = acc.run_id AND class_name = '0') AS f1_0,
    (SELECT precision FROM rep WHERE rep.run_id = acc.run_id AND class_name = '1') AS precision_1,
    (SELECT recall FROM rep WHERE rep.run_id = acc.run_id AND class_name = '1') AS recall_1,
    (SELECT f1 FROM rep WHERE rep.run_id = acc.run_id AND class_name = '1') AS f1_1,
    (SELECT f1 FROM rep WHERE rep.run_id = acc.run_id AND class_name = 'macro avg') AS macro_f1,
    (SELECT f1 FROM rep WHERE rep.run_id = acc.run_id AND class_name = 'weighted avg') AS weighted_f1
  FROM acc LEFT JOIN auc ON acc.run_id = auc.run_id)
SELECT run_id, metric, value FROM w, (VALUES {_METRIC_ROWS}) AS m(metric)
CROSS JOIN LATERAL (SELECT CASE metric {_METRIC_CASES} END AS value)
"""

# Films of two runs joined by id, repeated rows counted once.
COMPARE_SCORED_RUNS_SQL = """
WITH s AS (SELECT run_id, id, bool_or(prediction = trend) AS ok FROM film_scores GROUP BY run_id, id),
r AS (SELECT DISTINCT run_id FROM s)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(c.id) AS n_common,
  count(*) FILTER (WHERE c.a AND c.b) AS both_right, count(*) FILTER (WHERE c.a AND NOT c.b) AS only_a_right,
  count(*) FILTER (WHERE c.b AND NOT c.a) AS only_b_right, count(*) FILTER (WHERE NOT c.a AND NOT c.b) AS both_wrong
FROM r a JOIN r b ON a.run_id < b.run_id
LEFT JOIN (SELECT x.run_id AS run_a, y.run_id AS run_b, x.id, x.ok AS a, y.ok AS b FROM s x JOIN s y ON x.id = y.id) c
  ON c.run_a = a.run_id AND c.run_b = b.run_id
GROUP BY ALL
"""
