"""Each report with a plain-SQL statement of its result agrees with DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from trendmill.plans import cleaning, evaluation, exploration, training

CASES = [
    (cleaning.read_raw_export, cleaning.READ_RAW_EXPORT_SQL),
    (cleaning.drop_descriptive_columns, cleaning.DROP_DESCRIPTIVE_COLUMNS_SQL),
    (cleaning.coerce_release_dates, cleaning.COERCE_RELEASE_DATES_SQL),
    (cleaning.coerce_measures, cleaning.COERCE_MEASURES_SQL),
    (cleaning.dedup_film_rows, cleaning.DEDUP_FILM_ROWS_SQL),
    (cleaning.measure_medians, cleaning.MEASURE_MEDIANS_SQL),
    (cleaning.missing_value_log, cleaning.MISSING_VALUE_LOG_SQL),
    (cleaning.impute_measures, cleaning.IMPUTE_MEASURES_SQL),
    (cleaning.drop_undated_rows, cleaning.DROP_UNDATED_ROWS_SQL),
    (cleaning.fill_missing_genres, cleaning.FILL_MISSING_GENRES_SQL),
    (cleaning.release_date_parts, cleaning.RELEASE_DATE_PARTS_SQL),
    (cleaning.derive_profit, cleaning.DERIVE_PROFIT_SQL),
    (cleaning.split_genre_tokens, cleaning.SPLIT_GENRE_TOKENS_SQL),
    (cleaning.genre_indicator_columns, cleaning.GENRE_INDICATOR_COLUMNS_SQL),
    (cleaning.genre_vocabulary, cleaning.GENRE_VOCABULARY_SQL),
    (cleaning.genre_totals_after_cleaning, cleaning.GENRE_TOTALS_AFTER_CLEANING_SQL),
    (cleaning.raw_csv_roundtrip, cleaning.RAW_CSV_ROUNDTRIP_SQL),
    (cleaning.column_profile, cleaning.COLUMN_PROFILE_SQL),
    (cleaning.cleaned_vote_histogram, cleaning.CLEANED_VOTE_HISTOGRAM_SQL),
    (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    (cleaning.clean_legacy_export, cleaning.CLEAN_LEGACY_EXPORT_SQL),
    (cleaning.apply_fitted_cleaning_to_legacy, cleaning.APPLY_FITTED_CLEANING_TO_LEGACY_SQL),
    (training.features_csv_roundtrip, training.FEATURES_CSV_ROUNDTRIP_SQL),
    (training.assemble_feature_vector, training.ASSEMBLE_FEATURE_VECTOR_SQL),
    (exploration.explore_feature_sample, exploration.EXPLORE_FEATURE_SAMPLE_SQL),
    (training.profit_threshold_exact, training.PROFIT_THRESHOLD_EXACT_SQL),
    (training.label_trend, training.LABEL_TREND_SQL),
    (training.drop_leakage_columns, training.DROP_LEAKAGE_COLUMNS_SQL),
    (training.genre_prevalence, training.GENRE_PREVALENCE_SQL),
    (training.fold_rare_genres, training.FOLD_RARE_GENRES_SQL),
    (training.feature_layout, training.FEATURE_LAYOUT_SQL),
    (training.train_test_split, training.TRAIN_TEST_SPLIT_SQL),
    (training.class_balance, training.CLASS_BALANCE_SQL),
    (training.resample_positive_class, training.RESAMPLE_POSITIVE_CLASS_SQL),
    (training.rebalance_training_rows, training.REBALANCE_TRAINING_ROWS_SQL),
    (training.rebalanced_class_balance, training.REBALANCED_CLASS_BALANCE_SQL),
    (training.label_group_summary, training.LABEL_GROUP_SUMMARY_SQL),
    (training.preview_rows, training.PREVIEW_ROWS_SQL),
    (training.feature_table_profile, training.FEATURE_TABLE_PROFILE_SQL),
    (evaluation.positive_class_probability, evaluation.POSITIVE_CLASS_PROBABILITY_SQL),
    (evaluation.prediction_accuracy, evaluation.PREDICTION_ACCURACY_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.cumulative_score_counts, evaluation.CUMULATIVE_SCORE_COUNTS_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.evaluate_scored_runs, evaluation.EVALUATE_SCORED_RUNS_SQL),
    (evaluation.compare_scored_runs, evaluation.COMPARE_SCORED_RUNS_SQL),
    (exploration.vote_average_histogram, exploration.VOTE_AVERAGE_HISTOGRAM_SQL),
    (exploration.vote_average_density, exploration.VOTE_AVERAGE_DENSITY_SQL),
    (exploration.measure_histograms, exploration.MEASURE_HISTOGRAMS_SQL),
    (exploration.genre_totals, exploration.GENRE_TOTALS_SQL),
    (exploration.bernoulli_sample_films, exploration.BERNOULLI_SAMPLE_FILMS_SQL),
    (exploration.vote_scatter_sample, exploration.VOTE_SCATTER_SAMPLE_SQL),
]
TABLES = ("film_rows", "legacy_film_rows", "film_features", "film_scores")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, tables, query, sql):
    folder, con = tables
    df = query(spark, folder)
    got = _rows(df.collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.execute(sql).description]
