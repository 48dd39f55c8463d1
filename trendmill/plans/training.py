"""The training job: feature table to a trend forest, its hold-out scores and metrics.

Steps:

1. label    -- ``trend`` = 1 when profit reaches the median threshold (an actual
               profit value; ties get 1, a missing profit 0).
2. select   -- columns that leak the label or are not features are dropped.
3. fold     -- indicator columns with a share below 5% of all rows leave the
               feature list; one ``genre_rare`` flag replaces them.
4. assemble -- the features, in table order with ``genre_rare`` last, become one vector.
5. split    -- 80/20 by a hash of the film id, so a film's side never depends
               on partitioning.
6. rebalance-- class-1 training rows are resampled with replacement towards
               the size of class 0 (a Poisson copy count per row, keyed by id).
7. train    -- a 100-tree random forest, seed 42; scored on the test rows.

By default the threshold and rare set are fitted on all rows before the
split; ``fit_on="train"`` fits them on training rows only.  The fitted
threshold, rare set, assembler and forest are saved together as one
``PipelineModel``.

Each function taking ``(spark, data_dir)`` reads ``film_features`` (or
cleans ``film_rows`` first) from ``data_dir`` and returns one report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmill.operators.features import (
    BASE_FEATURES,
    LABEL,
    LEAKAGE_COLUMNS,
    GenreColumns,
    RareCategoryFolder,
    RareCategoryFolderModel,
    ThresholdLabeler,
    ThresholdLabelerModel,
    category_prevalence,
    indicator_columns,
    quoted,
    threshold_value,
    vector_as_array,
    vector_assembler,
)
from trendmill.operators.cleaning import GENRES_COLUMN, MedianImputer, drop_missing
from trendmill.operators.explore import group_summary
from trendmill.operators.metrics import cell_lists, cells_from_lists, curve_from_counts, outcome_counts, report_from_lists, score_counts
from trendmill.operators.model import forest, importance_frame, score_rows
from trendmill.operators.profiling import column_profile, preview
from trendmill.operators.quantiles import running_medians as medians_so_far
from trendmill.operators.quantiles import summarize_parts
from trendmill.operators.sampling import class_counts, copy_counts, count_classes, rebalance, resample_ratio, split_label
from trendmill.plans.cleaning import REPORT_MEASURES, clean_export, merged_records, read_export
from trendmill.plans.evaluation import evaluate_runs, metrics_from_counts
from trendmill.session import fresh_path, publish, stage_table, work_dir
from trendmill.sources.catalog import read_table
from trendmill.sources.csv import RAW_EXPORT_SCHEMA, read_raw_csv, read_typed_csv, write_csv

log = logging.getLogger(__name__)

KEY = "id"
SEED = 42
TRAIN_FRACTION = 0.8
METRIC_ORDER = ("n_train", "n_test", "accuracy", "auc", "precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1")


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_features")


# ---------------------------------------------------------------- fitted steps


def fit_labeler(df: DataFrame, relative_error: float = 0.0) -> ThresholdLabelerModel:
    """The profit threshold: exact lower median, or a sketch median within ``relative_error``."""
    return ThresholdLabeler("profit", LABEL, relative_error).fit(df)


def fit_folder(df: DataFrame, threshold: float = 0.05) -> RareCategoryFolderModel:
    """Which indicator columns are rare over all rows of ``df``."""
    return RareCategoryFolder(indicator_columns(df), threshold=threshold).fit(df)


def with_split(df: DataFrame, key: str = KEY, seed: int = SEED) -> DataFrame:
    return df.withColumn("split", split_label(key, TRAIN_FRACTION, seed))


def labelled(df: DataFrame, labeler: ThresholdLabelerModel, folder: RareCategoryFolderModel) -> DataFrame:
    return folder.transform(labeler.transform(df))


def model_input(df: DataFrame, labeler: ThresholdLabelerModel, folder: RareCategoryFolderModel, key: str = KEY) -> tuple[DataFrame, list[str]]:
    """Rows ``(key, features, trend)`` and the feature names in vector order."""
    layout = folder.feature_layout(BASE_FEATURES)
    return vector_assembler(layout).transform(labelled(df, labeler, folder)).select(key, "features", LABEL), layout


# ---------------------------------------------------------------- the job


@dataclass
class TrainingSets:
    """Labelled training and test rows, and what was fitted to make them."""

    labeler: ThresholdLabelerModel
    folder: RareCategoryFolderModel
    features: list[str]
    train: DataFrame
    test: DataFrame
    balanced: DataFrame
    class_sizes: dict


@dataclass
class TrainingRun:
    """Everything a training run produced."""

    pipeline: PipelineModel
    features: list[str]
    threshold: float
    rare: list[str]
    train: DataFrame
    test: DataFrame
    balanced: DataFrame
    predictions: DataFrame
    class_sizes: dict = field(default_factory=dict)
    model_path: str | None = None

    @property
    def forest(self):
        return self.pipeline.stages[-1]

    def release(self) -> None:
        """Drop the cached rebalanced training rows once the model is trained."""
        self.balanced.unpersist()


def training_sets(
    df: DataFrame, key: str = KEY, fit_on: str = "all", only_if_minority: bool = False, seed: int = SEED, threshold_error: float = 0.0
) -> TrainingSets:
    """Run steps 1 to 6 on a feature table.  Raises when either class of the training rows is empty.

    ``threshold_error`` is the rank error allowed for the median profit, 0 for the exact one.
    """
    split = with_split(df, key, seed)
    fit_rows = split.where(F.col("split") == "train") if fit_on == "train" else split
    labeler = fit_labeler(fit_rows, threshold_error)
    folder = fit_folder(fit_rows)
    rows, layout = model_input(split.drop("split"), labeler, folder, key)
    rows = rows.withColumn("split", split_label(key, TRAIN_FRACTION, seed))
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    balanced, sizes = rebalance(train, LABEL, 1, seed, key, only_if_minority, counts=count_classes(train, LABEL))
    return TrainingSets(labeler, folder, layout, train, test, balanced, sizes)


def train_trend_model(
    df: DataFrame,
    key: str = KEY,
    fit_on: str = "all",
    only_if_minority: bool = False,
    num_trees: int = 100,
    seed: int = SEED,
    model_path: str | None = None,
    threshold_error: float = 0.0,
) -> TrainingRun:
    """Run steps 1 to 7 on a feature table and save the fitted pipeline to ``model_path``.

    Raises when either class of the training rows is empty.
    """
    sets = training_sets(df, key, fit_on, only_if_minority, seed, threshold_error)
    balanced = sets.balanced.persist()
    after0, after1 = count_classes(balanced, LABEL)
    sizes = sets.class_sizes | {"n0_after": after0, "n1_after": after1}
    log.info("class sizes before rebalancing: %s / %s; after: %s / %s; resampled: %s", sizes["n0_before"], sizes["n1_before"], after0, after1, sizes["resampled"])
    model = forest(LABEL, "features", num_trees, seed).fit(balanced)
    pipeline = PipelineModel([sets.labeler, sets.folder, vector_assembler(sets.features), model])
    path = model_path or fresh_path(df.sparkSession, "trend_model")
    # A caller's path must be free: the run never deletes what it did not write.
    pipeline.write().save(path)
    predictions = score_rows(model, sets.test, [key, LABEL])
    return TrainingRun(pipeline, sets.features, sets.labeler.getThreshold(), sets.folder.getRareCols(), sets.train, sets.test, balanced, predictions, sizes, path)


def hold_out_metrics(run: TrainingRun) -> DataFrame:
    """Rows ``(metric, value)``: training and test sizes, accuracy, AUC and per-class scores.

    All test-set metrics come from one count of the outcomes, by the same
    operator that evaluates stored runs, so test rows are scored once.
    """
    spark = run.train.sparkSession
    wanted = {"n": "n_test", "accuracy": "accuracy", "auc": "auc"}
    wanted.update({f"{m}_{c}": f"{m}_{c}" for c in ("0", "1") for m in ("precision", "recall", "f1")})
    scored = run.predictions.withColumn("__run", F.lit("hold_out"))
    found = {wanted[r["metric"]]: r["value"] for r in evaluate_runs(scored, ["__run"]).collect() if r["metric"] in wanted}
    values = {"n_train": float(run.class_sizes["n0_after"] + run.class_sizes["n1_after"]), **found}
    values.setdefault("n_test", 0.0)
    return spark.createDataFrame([(m, None if values.get(m) is None else float(values[m])) for m in METRIC_ORDER], "metric string, value double")


# ---------------------------------------------------------------- reports


def profit_threshold_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label threshold: the lower median of profit."""
    t = threshold_value(features_table(spark, data_dir), "profit")
    return spark.createDataFrame([(t,)], "threshold double")


def profit_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label threshold from a quantile sketch, within 1% rank error."""
    t = threshold_value(features_table(spark, data_dir), "profit", 0.01)
    return spark.createDataFrame([(t,)], "threshold double")


def label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's label against the exact threshold."""
    df = features_table(spark, data_dir)
    return fit_labeler(df).transform(df).select(KEY, LABEL)


def trend_by_genre_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of films with trend 1 per genre and release year, and its change from the year before.

    A film counts for each of its genres and for ``all``.  ``change`` is NULL where the
    genre has no film in the year before.
    """
    df = features_table(spark, data_dir)
    genres = indicator_columns(df)
    held = F.array_compact(F.array(F.lit("all"), *(F.when(F.col(c) == 1, F.lit(c)) for c in genres)))
    films = fit_labeler(df).transform(df).select("year", LABEL, F.explode(held).alias("genre"))
    shares = films.groupBy("genre", "year").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL).cast("bigint")).alias("hits"))
    shares = shares.withColumn("share", F.col("hits") / F.col("n"))
    by_year = Window.partitionBy("genre").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("share").over(by_year))
    return shares.withColumn("change", F.col("share") - before)


def label_trend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's label against a sketch threshold (1% rank error)."""
    df = features_table(spark, data_dir)
    return fit_labeler(df, 0.01).transform(df).select(KEY, LABEL)


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature table without the columns that leak the label or are not features."""
    df = features_table(spark, data_dir)
    return fit_labeler(df).transform(df).drop(*LEAKAGE_COLUMNS)


def genre_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of films per genre indicator, and whether it is rare (below 5%)."""
    df = features_table(spark, data_dir)
    return category_prevalence(df, indicator_columns(df), 0.05)


def fold_rare_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """``genre_rare`` per film: 1 when any rare genre is set; no rows when nothing is rare."""
    df = features_table(spark, data_dir)
    folder = fit_folder(df)
    if not folder.getRareCols():
        return spark.createDataFrame([], "id bigint, genre_rare int")
    return folder.transform(df).select(KEY, "genre_rare")


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered model feature names."""
    layout = fit_folder(features_table(spark, data_dir)).feature_layout(BASE_FEATURES)
    return spark.createDataFrame(list(enumerate(layout)), "pos int, feature string")


def assemble_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's features as one numeric array, next to its label."""
    df = features_table(spark, data_dir)
    rows, _ = model_input(df, fit_labeler(df), fit_folder(df))
    return rows.select(KEY, vector_as_array("features").alias("features"), LABEL)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's side of the 80/20 split."""
    return features_table(spark, data_dir).select(KEY, split_label(KEY, TRAIN_FRACTION, SEED).alias("split"))


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features_table(spark, data_dir)
    return fit_labeler(df).transform(df).where(split_label(KEY, TRAIN_FRACTION, SEED) == "train").select(KEY, LABEL)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the training rows and the class-1 resampling ratio (NULL without class 1)."""
    stats = _training_rows(spark, data_dir).agg(F.count_if(F.col(LABEL) == 0).alias("n0"), F.count_if(F.col(LABEL) == 1).alias("n1"))
    ratio = F.when(F.col("n1") == 0, F.lit(None).cast("double")).otherwise(F.col("n0").cast("double") / F.col("n1").cast("double"))
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias(LABEL), F.col(f"n{k}").cast("long").alias("n")) for k in (0, 1)]))
    return stats.select(ratio.alias("ratio"), rows.alias("r")).select(f"r.{LABEL}", "r.n", "ratio")


def resample_positive_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy count of each class-1 training row when class 1 is resampled with replacement."""
    train = _training_rows(spark, data_dir)
    n0, n1 = count_classes(train, LABEL)
    lam = resample_ratio(n0, n1)
    return train.where(F.col(LABEL) == 1).select(KEY, copy_counts(lam, SEED, KEY).alias("copies"))


def rebalance_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebalanced training rows: class 0 once, class 1 repeated by its copy count."""
    balanced, _ = rebalance(_training_rows(spark, data_dir), LABEL, 1, SEED, KEY)
    return balanced.select(KEY, LABEL)


def rebalanced_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts after rebalancing, repeats counted."""
    balanced, _ = rebalance(_training_rows(spark, data_dir), LABEL, 1, SEED, KEY)
    return class_counts(balanced, LABEL)


def label_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean votes and runtime of each label group."""
    df = features_table(spark, data_dir)
    return group_summary(fit_labeler(df).transform(df), LABEL, list(BASE_FEATURES))


def _metrics_of(run: TrainingRun) -> DataFrame:
    run.release()
    return hold_out_metrics(run)


def train_trend_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the trend forest on the feature table and report hold-out metrics."""
    return _metrics_of(train_trend_model(features_table(spark, data_dir)))


def train_trend_forest_minority_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job that resamples class 1 only when it is the smaller class."""
    run = train_trend_model(features_table(spark, data_dir), only_if_minority=True)
    log.info("resampling applied: %s", run.class_sizes["resampled"])
    return _metrics_of(run)


def train_fit_on_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job whose threshold and rare set are fitted on training rows only."""
    return _metrics_of(train_trend_model(features_table(spark, data_dir), fit_on="train"))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the trend forest: predicted class and class-1 probability."""
    run = train_trend_model(features_table(spark, data_dir))
    run.release()
    return run.predictions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature of the trend forest, most important first."""
    run = train_trend_model(features_table(spark, data_dir))
    run.release()
    return importance_frame(spark, run.forest, run.features)


def saved_model_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained forest, load it back and score the test rows with both copies."""
    run = train_trend_model(features_table(spark, data_dir))
    run.release()
    reloaded = PipelineModel.load(run.model_path).stages[-1]
    before = score_rows(run.forest, run.test, [KEY]).select(KEY, F.col("score").alias("score_before"), F.col("prediction").alias("prediction_before"))
    after = score_rows(reloaded, run.test, [KEY]).select(KEY, F.col("score").alias("score_after"), F.col("prediction").alias("prediction_after"))
    return before.join(after, KEY).select(KEY, "score_before", "score_after", "prediction_before", "prediction_after")


def clean_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export (writing the cleaned table), then train and evaluate on it."""
    cleaned, _ = clean_export(read_export(spark, data_dir), fresh_path(spark, "film_cleaned"))
    return _metrics_of(train_trend_model(cleaned))


def csv_export_to_trend_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole path: raw CSV export, cleaned CSV table, forest trained and evaluated on that file.

    Both CSV tables are written below ``out_dir``, by default the work folder, as new
    versions that replace earlier ones for readers.  The threshold is an approximate
    median (1% rank error) and comes as one more metric.
    """
    out_dir = out_dir or work_dir(spark)
    raw = spark.read.schema(RAW_EXPORT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/film_rows.parquet")
    cleaned, _ = clean_export(read_raw_csv(spark, publish(raw, f"{out_dir}/raw_export", write_csv)))
    table = read_typed_csv(spark, publish(cleaned, f"{out_dir}/cleaned_films", write_csv), cleaned.schema)
    run = train_trend_model(table, threshold_error=0.01)
    threshold = spark.createDataFrame([("threshold", run.threshold)], "metric string, value double")
    return _metrics_of(run).union(threshold)


def forest_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything about the forest's test rows as ``(part, item, measure, value)``.

    Parts are the confusion ``matrix``, the per-class ``report``, the ROC ``curve`` and the
    ``total`` accuracy and AUC, all from one count of the outcomes.
    """
    run = train_trend_model(features_table(spark, data_dir))
    run.release()
    group = ["__run"]
    counts = outcome_counts(run.predictions.withColumn("__run", F.lit("hold_out")), group)
    lists = cell_lists(counts, group, weight="n")
    curve = curve_from_counts(score_counts(counts, group, weight="n"), group)

    def rows(table: DataFrame, part: str, item: Column, measures: list[str]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return table.select(F.lit(part).alias("part"), item.cast("string").alias("item"), F.inline(values))

    total = metrics_from_counts(counts, group).where(F.col("metric").isin("accuracy", "auc"))
    return (
        rows(cells_from_lists(lists, group), "matrix", F.concat_ws(",", "actual", "predicted"), ["n"])
        .union(rows(report_from_lists(lists, group), "report", F.col("class_name"), ["precision", "recall", "f1", "support"]))
        .union(rows(curve, "curve", F.col("point"), ["threshold", "fpr", "tpr"]))
        .union(total.select(F.lit("total"), F.lit("all"), "metric", "value"))
    )


def trend_forest_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes of the training rows before and after rebalancing, for each way to train the forest."""
    features = features_table(spark, data_dir)
    jobs = {
        "train_trend_forest": training_sets(features),
        "train_trend_forest_minority_rebalance": training_sets(features, only_if_minority=True),
        "train_fit_on_train_only": training_sets(features, fit_on="train"),
        "clean_then_train": training_sets(clean_export(read_export(spark, data_dir), fresh_path(spark, "film_cleaned"))[0]),
    }
    rows = []
    for job, sets in jobs.items():
        sizes = sets.class_sizes
        after = count_classes(sets.balanced, LABEL)
        rows += [(job, k, sizes[f"n{k}_before"], after[k], sizes["resampled"]) for k in (0, 1)]
    return spark.createDataFrame(rows, f"job string, {LABEL} int, n_before bigint, n_after bigint, resampled boolean")


def catalog_scorer(run: TrainingRun) -> PipelineModel:
    """The forest for tables that hold genre texts instead of the genre columns it was trained on."""
    _, folder, assembler, model = run.pipeline.stages
    return PipelineModel([GenreColumns(GENRES_COLUMN, folder.getInputCols()), folder, assembler, model])


def score_catalog(records: DataFrame, scorer: PipelineModel, key: str = KEY) -> DataFrame:
    """Rows ``(key, score, prediction)`` of films with the base measures and a genre text.

    Both are NULL for a film that lacks one of the measures.
    """
    known = reduce(Column.__and__, (F.col(c).isNotNull() for c in BASE_FEATURES))
    scored = score_rows(scorer, records.withColumn("__known", known).fillna(0.0, list(BASE_FEATURES)), [key, "__known"])
    score = F.when(F.col("__known"), F.col("score"))
    return scored.select(key, score.alias("score"), (score > 0.5).cast("int").cast("double").alias("prediction"))


def predict_catalog_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of every dated film of the raw export, by the forest trained on the feature table.

    The scorer is saved and loaded, as a job that scores each new export would do.
    """
    run = train_trend_model(features_table(spark, data_dir))
    run.release()
    path = fresh_path(spark, "catalog_scorer")
    catalog_scorer(run).write().save(path)
    merged = stage_table(merged_records(spark, data_dir), "merged_records")
    filled = MedianImputer(list(BASE_FEATURES)).fit(merged).transform(merged)
    return score_catalog(drop_missing(filled), PipelineModel.load(path))


def running_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians of the measures and profit as they stood after each release year.

    Every year's films leave a small summary in the work folder; the medians come
    from these alone, so a new year is added by appending its own summary.
    """
    path = fresh_path(spark, "year_summaries")
    summarize_parts(features_table(spark, data_dir), "year", [*REPORT_MEASURES, "profit"]).write.parquet(path)
    return medians_so_far(spark.read.parquet(path), "year").withColumnRenamed("column_name", "measure")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five films with the smallest id, all columns."""
    return preview(features_table(spark, data_dir), 5, KEY)


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null / null counts of every feature-table column."""
    return column_profile(features_table(spark, data_dir))


def features_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as CSV, read it back with inferred types and widen these to the table's own."""
    table = features_table(spark, data_dir)
    back = read_typed_csv(spark, publish(table, f"{work_dir(spark)}/features_csv", write_csv))
    return back.select(*[F.col(quoted(f.name)).cast(f.dataType).alias(f.name) for f in table.schema.fields])


# ---------------------------------------------------------------- reference SQL
#
# The reports above restated in plain SQL (DuckDB dialect, tables registered as
# views under their names), used as independent checks of the Spark jobs.

# Indicator columns of the feature table, in table order.
FEATURE_GENRES = (
    "genre_action",
    "genre_adventure",
    "genre_animation",
    "genre_comedy",
    "genre_crime",
    "genre_documentary",
    "genre_drama",
    "genre_family",
    "genre_fantasy",
    "genre_history",
    "genre_horror",
    "genre_music",
    "genre_mystery",
    "genre_romance",
    "genre_science_fiction",
    "genre_thriller",
    "genre_tv_movie",
    "genre_war",
    "genre_western",
)


def _uniform_sql(salt: str = "") -> str:
    return f"('0x' || substr(md5('42:{salt}' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296"


# Lower median of profit: the value at 1-based position ceil(n / 2).
PROFIT_THRESHOLD_EXACT_SQL = """
SELECT (SELECT max(profit) FROM (
          SELECT profit, row_number() OVER (ORDER BY profit) AS r, count(*) OVER () AS n
          FROM film_features WHERE profit IS NOT NULL) WHERE r = (n + 1) // 2) AS threshold
"""

LABEL_TREND_SQL = f"""
SELECT id, CAST(CASE WHEN profit >= t.threshold THEN 1 ELSE 0 END AS INTEGER) AS trend
FROM film_features, ({PROFIT_THRESHOLD_EXACT_SQL}) t
"""

DROP_LEAKAGE_COLUMNS_SQL = f"""
SELECT f.id, vote_average, vote_count, runtime, {", ".join(FEATURE_GENRES)}, l.trend
FROM film_features f JOIN ({LABEL_TREND_SQL}) l ON f.id = l.id
"""

GENRE_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS genre, CAST(sum({g}) AS BIGINT) AS n, sum({g}) / count(*) AS ratio, sum({g}) / count(*) < 0.05 AS is_rare FROM film_features"
    for g in FEATURE_GENRES
)

_RARE_FLAGS = ", ".join(f"bool_or(is_rare) FILTER (WHERE genre = '{g}') AS r_{g}" for g in FEATURE_GENRES)

FOLD_RARE_GENRES_SQL = f"""
WITH prev AS ({GENRE_PREVALENCE_SQL}), r AS (SELECT {_RARE_FLAGS}, bool_or(is_rare) AS any_rare FROM prev)
SELECT id, CAST(CASE WHEN {" OR ".join(f"(r_{g} AND {g} > 0)" for g in FEATURE_GENRES)} THEN 1 ELSE 0 END AS INTEGER) AS genre_rare
FROM film_features, r WHERE r.any_rare
"""

FEATURE_LAYOUT_SQL = f"""
WITH prev AS ({" UNION ALL ".join(f"SELECT {10 + i} AS o, * FROM ({GENRE_PREVALENCE_SQL}) WHERE genre = '{g}'" for i, g in enumerate(FEATURE_GENRES))}),
feats AS (
  SELECT 0 AS o, 'vote_average' AS feature UNION ALL SELECT 1, 'vote_count' UNION ALL SELECT 2, 'runtime'
  UNION ALL SELECT o, genre FROM prev WHERE NOT is_rare
  UNION ALL SELECT 1000, 'genre_rare' WHERE EXISTS (SELECT 1 FROM prev WHERE is_rare))
SELECT CAST(row_number() OVER (ORDER BY o) - 1 AS INTEGER) AS pos, feature FROM feats
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT id, CASE WHEN {_uniform_sql()} < 0.8 THEN 'train' ELSE 'test' END AS split FROM film_features"

_TRAINING_ROWS = f"SELECT l.id, l.trend FROM ({LABEL_TREND_SQL}) l JOIN ({TRAIN_TEST_SPLIT_SQL}) s ON l.id = s.id WHERE s.split = 'train'"

CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE trend = 0) AS n0, count(*) FILTER (WHERE trend = 1) AS n1 FROM ({_TRAINING_ROWS}))
SELECT 0 AS trend, n0 AS n, CASE WHEN n1 = 0 THEN NULL ELSE n0 / n1 END AS ratio FROM c
UNION ALL SELECT 1, n1, CASE WHEN n1 = 0 THEN NULL ELSE n0 / n1 END FROM c
"""

# Poisson copy counts: the smallest k with P(X <= k) >= u, X ~ Poisson(n0 / n1).
RESAMPLE_POSITIVE_CLASS_SQL = f"""
WITH tr AS ({_TRAINING_ROWS}),
c AS (SELECT CAST(count(*) FILTER (WHERE trend = 0) AS DOUBLE) / count(*) FILTER (WHERE trend = 1) AS lam FROM tr),
ks AS (SELECT unnest(range(0, CAST(lam + 50 * sqrt(lam) + 101 AS BIGINT))) AS k, lam FROM c),
cdf AS (SELECT k, sum(exp(k * ln(lam) - lam - lgamma(k + 1))) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp FROM ks),
u AS (SELECT id, {_uniform_sql('resample:')} AS v FROM tr WHERE trend = 1)
SELECT id, CAST((SELECT count(*) FROM cdf WHERE cp < u.v) AS INTEGER) AS copies FROM u
"""

REBALANCE_TRAINING_ROWS_SQL = f"""
SELECT id, trend FROM ({_TRAINING_ROWS}) WHERE trend = 0
UNION ALL
SELECT id, 1 AS trend FROM (SELECT id, unnest(range(copies)) FROM ({RESAMPLE_POSITIVE_CLASS_SQL}))
"""

REBALANCED_CLASS_BALANCE_SQL = f"""
WITH b AS ({REBALANCE_TRAINING_ROWS_SQL})
SELECT 0 AS trend, count(*) FILTER (WHERE trend = 0) AS n FROM b
UNION ALL SELECT 1, count(*) FILTER (WHERE trend = 1) FROM b
"""

LABEL_GROUP_SUMMARY_SQL = f"""
SELECT l.trend, count(*) AS n, avg(vote_average) AS mean_vote_average, avg(vote_count) AS mean_vote_count, avg(runtime) AS mean_runtime
FROM film_features f JOIN ({LABEL_TREND_SQL}) l ON f.id = l.id GROUP BY l.trend
"""

PREVIEW_ROWS_SQL = "SELECT * FROM film_features ORDER BY id LIMIT 5"

_SPARK_TYPE = "CASE any_value(typeof({c})) WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'INTEGER' THEN 'int' END"

_FEATURE_TABLE_COLUMNS = (
    "id", "vote_average", "vote_count", "release_date", "revenue", "runtime", "budget", "popularity", "year", "month", "profit",
) + FEATURE_GENRES

FEATURE_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_SPARK_TYPE.format(c=c)} AS data_type, count({c}) AS non_null, count(*) - count({c}) AS nulls FROM film_features"
    for c in _FEATURE_TABLE_COLUMNS
)

# A CSV round trip of the feature table returns the table itself.
FEATURES_CSV_ROUNDTRIP_SQL = "SELECT * FROM film_features"

# Features in layout order: base columns, non-rare indicators, then genre_rare when any genre is rare.
ASSEMBLE_FEATURE_VECTOR_SQL = f"""
WITH prev AS ({GENRE_PREVALENCE_SQL}), r AS (SELECT {_RARE_FLAGS}, bool_or(is_rare) AS any_rare FROM prev)
SELECT f.id,
  [CAST(vote_average AS DOUBLE), vote_count, runtime]
  || list_transform(list_filter([{", ".join(f"{{'v': CAST({g} AS DOUBLE), 'k': NOT r_{g}}}" for g in FEATURE_GENRES)}], lambda x: x.k), lambda x: x.v)
  || CASE WHEN any_rare THEN [CASE WHEN {" OR ".join(f"(r_{g} AND {g} > 0)" for g in FEATURE_GENRES)} THEN 1.0 ELSE 0.0 END] ELSE [] END
  AS features,
  l.trend
FROM film_features f JOIN ({LABEL_TREND_SQL}) l ON f.id = l.id, r
"""
