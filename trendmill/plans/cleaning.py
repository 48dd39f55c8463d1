"""The cleaning job: raw catalog export to the wide feature table, and its reports.

Steps, in an order that changes the result and is kept on purpose:

1. read       -- all text; missing-value tokens become NULL.
2. drop       -- descriptive columns go (the row key is carried, never compared).
3. coerce     -- measures to doubles, the release date to a date, leniently.
4. merge      -- records equal in every remaining column merge, keeping the
                 smallest key; ``genres`` is still raw text here.
5. impute     -- each measure's gaps take its exact median over merged records,
                 undated ones included.
6. drop undated records.
7. features   -- year, month, profit, and one 0/1 column per genre token of the
                 dated records, the vocabulary sorted by code point.

``CatalogCleaner`` learns the medians and the vocabulary; its model applies
them to any export, so an older export with other columns is cleaned with the
state fitted on the main one.  Steps whose columns are absent are skipped and
unknown columns pass through.

Each function taking ``(spark, data_dir)`` reads the catalog tables from
``data_dir`` and returns one report as a DataFrame.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmill.functions.parsing import lenient_date, lenient_double
from trendmill.functions.text import NA_TOKENS, split_tokens
from trendmill.operators.cleaning import (
    DATE_COLUMN,
    GENRES_COLUMN,
    MEASURE_COLUMNS,
    MedianImputer,
    MedianImputerModel,
    coerce_types,
    drop_columns,
    drop_missing,
    fill_constant,
    merge_duplicates,
    order_cleaned,
)
from trendmill.operators.explore import histogram
from trendmill.operators.profiling import column_profile as profile_columns
from trendmill.operators.profiling import null_counts, step_counts
from trendmill.operators.features import (
    GenreEncoder,
    GenreEncoderModel,
    add_date_parts,
    add_profit,
    distinct_tokens,
    fit_vocabulary,
    indicator_names,
    numbered_tokens,
    token_rows,
)
from trendmill.operators.quantiles import approx_medians, exact_medians, medians_frame
from trendmill.session import fresh_path, publish, stage_table, work_dir
from trendmill.sources.csv import RAW_EXPORT_SCHEMA, na_to_null, read_raw_csv, write_csv

KEY = "id"
# Measures in the order reports list them.
REPORT_MEASURES = ("vote_average", "vote_count", "revenue", "runtime", "budget", "popularity")


def read_export(spark: SparkSession, data_dir: str, table: str = "film_rows", schema: T.StructType | None = None) -> DataFrame:
    """Read an export table with missing-value tokens as NULL; ``schema`` declares its columns when given."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return na_to_null(reader.parquet(path), keep=(KEY,))


def prepare(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Steps 2 to 4: drop descriptive columns, coerce types, merge equal records."""
    typed = coerce_types(drop_columns(raw, keep=(key,)))
    return order_cleaned(merge_duplicates(typed, key), key)


class CatalogCleaner(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the cleaning state of an export: measure medians and the genre vocabulary."""

    key = Param(Params._dummy(), "key", "row key carried through cleaning", typeConverter=TypeConverters.toString)

    def __init__(self, key: str = KEY):
        super().__init__()
        self._set(key=key)

    def _fit(self, dataset: DataFrame) -> "CatalogCleanerModel":
        return self.fit_prepared(prepare(dataset, self.getOrDefault(self.key)))

    def fit_prepared(self, prepared: DataFrame) -> "CatalogCleanerModel":
        """Fit on merged records (the output of ``prepare``)."""
        imputer = MedianImputer(list(MEASURE_COLUMNS)).fit(prepared)
        encoder = GenreEncoder(GENRES_COLUMN).fit(drop_missing(prepared))
        return CatalogCleanerModel(
            key=self.getOrDefault(self.key),
            medianCols=imputer.getInputCols(),
            medianValues=imputer.getOrDefault(imputer.medians),
            vocabulary=encoder.getVocabulary(),
            indicatorCols=encoder.getOutputCols(),
        )


class CatalogCleanerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Cleans an export with fitted medians and vocabulary (steps 2 to 7)."""

    key = Param(Params._dummy(), "key", "row key carried through cleaning", typeConverter=TypeConverters.toString)
    medianCols = Param(Params._dummy(), "medianCols", "measures with a fitted median", typeConverter=TypeConverters.toListString)
    medianValues = Param(Params._dummy(), "medianValues", "fitted medians (NaN when none)", typeConverter=TypeConverters.toListFloat)
    vocabulary = Param(Params._dummy(), "vocabulary", "sorted genre tokens", typeConverter=TypeConverters.toListString)
    indicatorCols = Param(Params._dummy(), "indicatorCols", "indicator column per token", typeConverter=TypeConverters.toListString)

    def __init__(self, key: str = KEY, medianCols=None, medianValues=None, vocabulary=None, indicatorCols=None):
        super().__init__()
        self._set(
            key=key,
            medianCols=list(medianCols or []),
            medianValues=list(medianValues or []),
            vocabulary=list(vocabulary or []),
            indicatorCols=list(indicatorCols or []),
        )

    def imputer(self) -> MedianImputerModel:
        return MedianImputerModel(inputCols=self.getOrDefault(self.medianCols), medians=self.getOrDefault(self.medianValues))

    def encoder(self) -> GenreEncoderModel:
        return GenreEncoderModel(GENRES_COLUMN, self.getOrDefault(self.vocabulary), self.getOrDefault(self.indicatorCols))

    def medians(self) -> dict[str, float | None]:
        return self.imputer().median_map()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transform_prepared(prepare(dataset, self.getOrDefault(self.key)))

    def transform_prepared(self, prepared: DataFrame) -> DataFrame:
        """Steps 5 to 7 on merged records."""
        dated = fill_constant(drop_missing(self.imputer().transform(prepared)), GENRES_COLUMN, "")
        featured = add_profit(add_date_parts(dated))
        return self.encoder().transform(featured)


def merged_records(spark: SparkSession, data_dir: str, table: str = "film_rows") -> DataFrame:
    """Merged, typed records of an export (steps 1 to 4)."""
    return prepare(read_export(spark, data_dir, table))


def clean_export(
    raw: DataFrame, out_path: str | None = None, cleaner: CatalogCleanerModel | None = None, mode: str = "errorifexists"
) -> tuple[DataFrame, CatalogCleanerModel]:
    """Clean a raw export; fit the cleaning state on it unless ``cleaner`` is given.

    Merged records are written once to the work folder, so the
    de-duplication shuffle runs once and the median pass, the vocabulary pass
    and the final projection each read only their columns.  With ``out_path``
    the cleaned table is written there as Parquet and the returned DataFrame
    reads it back, so later jobs start from the written table instead of
    recomputing the cleaning; an existing table there is an error unless
    ``mode="overwrite"`` asks to replace it.
    """
    prepared = stage_table(prepare(raw), "merged_records")
    model = cleaner if cleaner is not None else CatalogCleaner().fit_prepared(prepared)
    cleaned = model.transform_prepared(prepared)
    if out_path is None:
        return cleaned, model
    cleaned.write.mode(mode).parquet(out_path)
    return raw.sparkSession.read.parquet(out_path), model


# ---------------------------------------------------------------- reports


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with its declared 24-column schema, missing-value tokens as NULL."""
    return read_export(spark, data_dir, "film_rows", RAW_EXPORT_SCHEMA)


def raw_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw export as CSV and read it back; texts with quotes and line breaks survive."""
    raw = spark.read.schema(RAW_EXPORT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/film_rows.parquet")
    return read_raw_csv(spark, publish(raw, f"{work_dir(spark)}/raw_export_csv", write_csv))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null / null counts of every column of the raw export."""
    return profile_columns(read_raw_export(spark, data_dir))


def drop_descriptive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export without its descriptive columns; the key is kept to name rows."""
    raw = read_export(spark, data_dir)
    kept = drop_columns(raw, keep=(KEY,))
    return kept.select(KEY, "vote_average", "vote_count", "release_date", "revenue", "runtime", "budget", "popularity", "genres")


def coerce_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's release date parsed leniently (valid ``yyyy-MM-dd`` or NULL)."""
    return coerce_types(read_export(spark, data_dir).select(KEY, DATE_COLUMN))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's six measures parsed leniently as doubles."""
    return coerce_types(read_export(spark, data_dir).select(KEY, *REPORT_MEASURES))


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that typing turns into gaps, per column with the number of rows that hold them."""
    columns = (DATE_COLUMN, *REPORT_MEASURES)
    raw = read_export(spark, data_dir).select(*columns)
    texts = F.array(*(F.struct(F.lit(c).alias("column_name"), F.when((lenient_date if c == DATE_COLUMN else lenient_double)(c).isNull(), F.col(c)).alias("value_text")) for c in columns))
    rejected = raw.select(F.explode(texts).alias("r")).select("r.*").where("value_text is not null")
    return rejected.groupBy("column_name", "value_text").agg(F.count(F.lit(1)).alias("n"))


def dedup_film_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records: one row per distinct typed record, with its smallest id."""
    return merged_records(spark, data_dir)


def measure_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each measure over merged records (the values that fill gaps)."""
    medians = exact_medians(merged_records(spark, data_dir), list(REPORT_MEASURES), kind="interpolated")
    return medians_frame(spark, medians)


def approx_measure_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the measures (1% rank error), one bounded-memory pass."""
    return medians_frame(spark, approx_medians(merged_records(spark, data_dir), list(REPORT_MEASURES), 0.01))


def missing_value_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the cleaned columns over merged records."""
    cols = ["vote_average", "vote_count", "revenue", "runtime", "budget", "popularity", "release_date", "genres"]
    return null_counts(merged_records(spark, data_dir), cols)


def impute_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records with each measure's gaps filled by its median."""
    merged = merged_records(spark, data_dir)
    filled = MedianImputer(list(MEASURE_COLUMNS)).fit(merged).transform(merged)
    return filled.select(KEY, *REPORT_MEASURES)


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(merged_records(spark, data_dir))


def drop_undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records that have a valid release date."""
    return _dated(spark, data_dir).select(KEY, DATE_COLUMN)


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated records' genres text, NULL replaced by the empty string."""
    return fill_constant(_dated(spark, data_dir), GENRES_COLUMN, "").select(KEY, GENRES_COLUMN)


def release_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year and month of each dated record."""
    return add_date_parts(_dated(spark, data_dir)).select(KEY, "year", "month")


def derive_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit (filled revenue minus filled budget) of each dated record."""
    merged = merged_records(spark, data_dir)
    imputer = MedianImputer(["revenue", "budget"]).fit(merged)
    return add_profit(drop_missing(imputer.transform(merged))).select(KEY, "profit")


def split_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre token of each dated record, with its position."""
    return token_rows(_dated(spark, data_dir), KEY, GENRES_COLUMN)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted distinct genre tokens of dated records, which name the indicator columns."""
    return numbered_tokens(_dated(spark, data_dir), GENRES_COLUMN)


def genre_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre token with the name of its 0/1 column in the cleaned table."""
    tokens = fit_vocabulary(_dated(spark, data_dir), GENRES_COLUMN)
    return spark.createDataFrame(list(zip(range(len(tokens)), tokens, indicator_names(tokens))), "idx int, token string, column_name string")


def genre_totals_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records per genre token; a record counts once per token it carries."""
    tokens = _dated(spark, data_dir).select(F.explode(F.array_distinct(split_tokens(GENRES_COLUMN))).alias("genre"))
    return tokens.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def cleaned_vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of vote_average over all cleaned records (gaps filled, undated dropped)."""
    merged = merged_records(spark, data_dir).select("vote_average", DATE_COLUMN)
    filled = MedianImputer(["vote_average"]).fit(merged).transform(merged)
    return histogram(drop_missing(filled), "vote_average", 30)


def cleaning_audit_of(raw: DataFrame) -> DataFrame:
    """Rows ``(step, stage, n_rows, n_columns, removed)`` for each cleaning step of ``raw``."""
    spark = raw.sparkSession
    n_read = raw.count()
    dropped = drop_columns(raw, keep=(KEY,))
    prepared = stage_table(prepare(raw), "merged_records")
    counts = prepared.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(DATE_COLUMN)).alias("dated")).first() if DATE_COLUMN in prepared.columns else None
    n_merged = counts["n"] if counts else prepared.count()
    n_dated = counts["dated"] if counts else n_merged
    width = len([c for c in dropped.columns if c != KEY])
    # a model without fitted state gives all columns but one for each token
    cleaned_cols = CatalogCleanerModel().transform_prepared(prepared).columns
    dated = drop_missing(prepared)
    n_tokens = distinct_tokens(dated, GENRES_COLUMN).count() if GENRES_COLUMN in prepared.columns else 0
    n_features = len([c for c in cleaned_cols if c != KEY]) + n_tokens
    rows = step_counts(
        [
            ("read", n_read, len(raw.columns)),
            ("drop_columns", n_read, width),
            ("coerce", n_read, width),
            ("dedup", n_merged, width),
            ("impute", n_merged, width),
            ("drop_undated", n_dated, width),
            ("features", n_dated, n_features),
        ]
    )
    return spark.createDataFrame(rows, "step int, stage string, n_rows bigint, n_columns int, removed bigint")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns after each cleaning step of the raw export, with the rows each step removed."""
    return cleaning_audit_of(read_export(spark, data_dir))


def clean_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the older export: absent columns' steps are skipped, unknown ``video`` passes through.

    The cleaned table is written to the work folder, in place of earlier output, and read back.
    """
    cleaned, _ = clean_export(read_export(spark, data_dir, "legacy_film_rows"))
    return spark.read.parquet(publish(cleaned, f"{work_dir(spark)}/legacy_cleaned", lambda df, path: df.write.parquet(path)))


def apply_fitted_cleaning_to_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the older export with the medians fitted on the main export, saved and reloaded.

    The fitted cleaning state is written to the work folder as a reusable
    stage and loaded back before it is applied; nothing is fitted on the
    older export.
    """
    prepared = stage_table(merged_records(spark, data_dir), "merged_records")
    fitted = CatalogCleaner().fit_prepared(prepared)
    path = fresh_path(spark, "cleaning_state")
    fitted.write().save(path)
    reloaded = CatalogCleanerModel.load(path)
    return reloaded.transform(read_export(spark, data_dir, "legacy_film_rows"))


def clean_film_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feature table of the raw export, written to the work folder and read back."""
    cleaned, _ = clean_export(read_export(spark, data_dir), fresh_path(spark, "film_cleaned"))
    return cleaned



# ---------------------------------------------------------------- reference SQL
#
# The reports above restated in plain SQL (DuckDB dialect, tables registered as
# views under their names), used as independent checks of the Spark jobs.

_NA_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"
_WS = r"[ \t\n\x0B\f\r]"
_DECIMAL = _WS + r"*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)" + _WS + "*"


def _na(col: str) -> str:
    return f"CASE WHEN {col} IN {_NA_LIST} THEN NULL ELSE {col} END"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_DECIMAL}') THEN TRY_CAST(regexp_extract({col}, '{_DECIMAL}', 1) AS DOUBLE) END"


def _date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END"


READ_RAW_EXPORT_SQL = "SELECT id, " + ", ".join(f"{_na(c)} AS {c}" for c in RAW_EXPORT_SCHEMA.fieldNames()[1:]) + " FROM film_rows"

DROP_DESCRIPTIVE_COLUMNS_SQL = (
    "SELECT id, "
    + ", ".join(f"{_na(c)} AS {c}" for c in ("vote_average", "vote_count", "release_date", "revenue", "runtime", "budget", "popularity", "genres"))
    + " FROM film_rows"
)

COERCE_RELEASE_DATES_SQL = f"SELECT id, {_date(_na('release_date'))} AS release_date FROM film_rows"

COERCE_MEASURES_SQL = "SELECT id, " + ", ".join(f"{_num(_na(c))} AS {c}" for c in REPORT_MEASURES) + " FROM film_rows"

# Typed rows merged on their content, keeping the smallest id.
DEDUP_FILM_ROWS_SQL = (
    "SELECT min(id) AS id, vote_average, vote_count, release_date, revenue, runtime, budget, popularity, genres FROM ("
    "SELECT id, "
    + ", ".join(f"{_num(_na(c))} AS {c}" for c in ("vote_average", "vote_count"))
    + f", {_date(_na('release_date'))} AS release_date, "
    + ", ".join(f"{_num(_na(c))} AS {c}" for c in ("revenue", "runtime", "budget", "popularity"))
    + f", {_na('genres')} AS genres FROM film_rows) t "
    "GROUP BY vote_average, vote_count, release_date, revenue, runtime, budget, popularity, genres"
)

_MEASURE_NAMES = "(VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(REPORT_MEASURES)) + ") AS names(pos, column_name)"

# Exact interpolated median per measure: the mean of the values at the two middle ranks.
MEASURE_MEDIANS_SQL = f"""
WITH merged AS ({DEDUP_FILM_ROWS_SQL}),
long AS (UNPIVOT merged ON {", ".join(REPORT_MEASURES)} INTO NAME column_name VALUE v),
ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long WHERE v IS NOT NULL),
med AS (
  SELECT column_name,
         (max(v) FILTER (WHERE r = (n - 1) // 2) + max(v) FILTER (WHERE r = n // 2)) / 2 AS median_value
  FROM ranked GROUP BY column_name)
SELECT names.column_name, med.median_value FROM {_MEASURE_NAMES} LEFT JOIN med USING (column_name)
"""

MISSING_VALUE_LOG_SQL = (
    f"WITH merged AS ({DEDUP_FILM_ROWS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM merged"
        for c in ("vote_average", "vote_count", "revenue", "runtime", "budget", "popularity", "release_date", "genres")
    )
)

_MEDIAN_PIVOT = ", ".join(f"max(median_value) FILTER (WHERE column_name = '{c}') AS m_{c}" for c in REPORT_MEASURES)

IMPUTE_MEASURES_SQL = f"""
WITH merged AS ({DEDUP_FILM_ROWS_SQL}),
medians AS (SELECT {_MEDIAN_PIVOT} FROM ({MEASURE_MEDIANS_SQL}))
SELECT id, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in REPORT_MEASURES)}
FROM merged, medians
"""

DROP_UNDATED_ROWS_SQL = f"SELECT id, release_date FROM ({DEDUP_FILM_ROWS_SQL}) WHERE release_date IS NOT NULL"

FILL_MISSING_GENRES_SQL = f"SELECT id, coalesce(genres, '') AS genres FROM ({DEDUP_FILM_ROWS_SQL}) WHERE release_date IS NOT NULL"

RELEASE_DATE_PARTS_SQL = (
    f"SELECT id, CAST(year(release_date) AS INTEGER) AS year, CAST(month(release_date) AS INTEGER) AS month "
    f"FROM ({DEDUP_FILM_ROWS_SQL}) WHERE release_date IS NOT NULL"
)

DERIVE_PROFIT_SQL = f"""
WITH merged AS ({DEDUP_FILM_ROWS_SQL}),
medians AS (SELECT {_MEDIAN_PIVOT} FROM ({MEASURE_MEDIANS_SQL}))
SELECT id, coalesce(revenue, m_revenue) - coalesce(budget, m_budget) AS profit
FROM merged, medians WHERE release_date IS NOT NULL
"""

# Unicode white space as Java's (?U)\s sees it.
_USPACE = r"[\s\p{Z}\x{85}\x{0B}]"

# Genre tokens of dated records: cut at commas, strip Unicode white space, drop
# empties; positions count kept tokens of each record (records may share an id).
_TOKENS_CTE = f"""dated AS (
  SELECT row_number() OVER () AS rid, id, string_split(coalesce(genres, ''), ',') AS parts
  FROM ({DEDUP_FILM_ROWS_SQL}) WHERE release_date IS NOT NULL),
pieces AS (SELECT rid, id, unnest(range(1, len(parts) + 1)) AS i, unnest(parts) AS piece FROM dated),
toks AS (SELECT rid, id, i, regexp_replace(piece, '^{_USPACE}+|{_USPACE}+$', '', 'g') AS token FROM pieces WHERE true)"""

SPLIT_GENRE_TOKENS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT id, CAST(row_number() OVER (PARTITION BY rid ORDER BY i) AS INTEGER) AS pos, token FROM toks WHERE token <> ''
"""

GENRE_VOCABULARY_SQL = f"""
WITH {_TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS idx, token
FROM (SELECT DISTINCT token FROM toks WHERE token <> '')
"""

# The first token of those equal ignoring case keeps its plain name; the others get a number.
GENRE_INDICATOR_COLUMNS_SQL = f"""
SELECT idx, token, 'genre_' || token || CASE WHEN r = 1 AND lower(token) <> 'rare' THEN '' ELSE '_' || (r + CAST(lower(token) = 'rare' AS INTEGER)) END AS column_name
FROM (SELECT *, row_number() OVER (PARTITION BY lower(token) ORDER BY idx) AS r FROM ({GENRE_VOCABULARY_SQL}))
"""

GENRE_TOTALS_AFTER_CLEANING_SQL = f"""
WITH {_TOKENS_CTE}
SELECT token AS genre, count(DISTINCT rid) AS n FROM toks WHERE token <> '' GROUP BY token
"""

# A raw CSV round trip returns exactly the rows of the raw export as read.
RAW_CSV_ROUNDTRIP_SQL = READ_RAW_EXPORT_SQL

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'bigint' if c == 'id' else 'string'}' AS data_type, "
    f"count(x) AS non_null, count(*) - count(x) AS nulls FROM (SELECT {c if c == 'id' else _na(c)} AS x FROM film_rows)"
    for c in RAW_EXPORT_SCHEMA.fieldNames()
)

# Medians over the merged main export, one row: m_<measure> per measure.
_MAIN_MEDIANS = f"(SELECT {_MEDIAN_PIVOT} FROM ({MEASURE_MEDIANS_SQL}))"

def histogram_sql(column: str, table: str = "film_features", measure: str | None = None) -> str:
    """30 equal-width bins of ``column``; bin i holds lo + i*w <= v < lo + (i+1)*w, the last also the maximum."""
    label = f"'{measure}' AS measure, " if measure else ""
    return f"""
SELECT {label}g.bin, g.lo, g.hi, count(vb.bin) AS n FROM (
  SELECT CAST(i AS INTEGER) AS bin, L + i * w AS lo, L + (i + 1) * w AS hi FROM (
    SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS L,
           ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / 30 AS w
    FROM (SELECT min({column}) AS lo0, max({column}) AS hi0 FROM {table}) WHERE lo0 IS NOT NULL), range(30) t(i)) g
LEFT JOIN (
  SELECT CASE WHEN i0 > 0 AND x < L + i0 * w THEN i0 - 1 WHEN i0 < 29 AND x >= L + (i0 + 1) * w THEN i0 + 1 ELSE i0 END AS bin
  FROM (SELECT {column} AS x, L, w, CAST(least(greatest(floor(({column} - L) / w), 0), 29) AS BIGINT) AS i0
        FROM {table}, (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS L,
                              ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / 30 AS w
                       FROM (SELECT min({column}) AS lo0, max({column}) AS hi0 FROM {table}))
        WHERE {column} IS NOT NULL)) vb ON vb.bin = g.bin
GROUP BY g.bin, g.lo, g.hi
"""


# vote_average of every cleaned record: gaps filled with the median, undated dropped.
_CLEANED_VOTES = (
    f"(SELECT coalesce(vote_average, m_vote_average) AS vote_average FROM ({DEDUP_FILM_ROWS_SQL}), {_MAIN_MEDIANS} "
    "WHERE release_date IS NOT NULL) cv"
)

CLEANED_VOTE_HISTOGRAM_SQL = histogram_sql("vote_average", _CLEANED_VOTES)

# Legacy export: typed and merged on its own columns, ``video`` included.
_LEGACY_MERGED = (
    "SELECT min(id) AS id, vote_average, vote_count, release_date, revenue, runtime, popularity, video FROM ("
    "SELECT id, "
    + ", ".join(f"{_num(_na(c))} AS {c}" for c in ("vote_average", "vote_count"))
    + f", {_date(_na('release_date'))} AS release_date, "
    + ", ".join(f"{_num(_na(c))} AS {c}" for c in ("revenue", "runtime", "popularity"))
    + f", {_na('video')} AS video FROM legacy_film_rows) t "
    "GROUP BY vote_average, vote_count, release_date, revenue, runtime, popularity, video"
)

_LEGACY_MEASURES = ("vote_average", "vote_count", "revenue", "runtime", "popularity")

_LEGACY_MEDIANS = f"""(
  SELECT {", ".join(f"(max(v) FILTER (WHERE column_name = '{c}' AND r = (n - 1) // 2) + max(v) FILTER (WHERE column_name = '{c}' AND r = n // 2)) / 2 AS m_{c}" for c in _LEGACY_MEASURES)}
  FROM (SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS r, count(*) OVER (PARTITION BY column_name) AS n
        FROM (UNPIVOT ({_LEGACY_MERGED}) ON {", ".join(_LEGACY_MEASURES)} INTO NAME column_name VALUE v) WHERE v IS NOT NULL))"""


def _legacy_cleaned(medians: str) -> str:
    return (
        "SELECT id, "
        + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in ("vote_average", "vote_count"))
        + ", release_date, "
        + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in ("revenue", "runtime", "popularity"))
        + ", video, CAST(year(release_date) AS INTEGER) AS year, CAST(month(release_date) AS INTEGER) AS month "
        f"FROM ({_LEGACY_MERGED}), {medians} WHERE release_date IS NOT NULL"
    )


# The older export cleaned with medians fitted on itself.
CLEAN_LEGACY_EXPORT_SQL = _legacy_cleaned(_LEGACY_MEDIANS)

# The older export cleaned with the medians of the main export.
APPLY_FITTED_CLEANING_TO_LEGACY_SQL = _legacy_cleaned(_MAIN_MEDIANS)

CLEANING_AUDIT_SQL = f"""
WITH raw AS (SELECT count(*) AS n FROM film_rows),
merged AS (SELECT count(*) AS n, count(release_date) AS dated FROM ({DEDUP_FILM_ROWS_SQL})),
vocab AS (SELECT count(*) AS v FROM ({GENRE_VOCABULARY_SQL}))
SELECT CAST(step AS INTEGER) AS step, stage, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_columns AS INTEGER) AS n_columns,
       CAST(removed AS BIGINT) AS removed FROM (
  SELECT 1 AS step, 'read' AS stage, raw.n AS n_rows, 24 AS n_columns, 0 AS removed FROM raw
  UNION ALL SELECT 2, 'drop_columns', raw.n, 8, 0 FROM raw
  UNION ALL SELECT 3, 'coerce', raw.n, 8, 0 FROM raw
  UNION ALL SELECT 4, 'dedup', merged.n, 8, raw.n - merged.n FROM raw, merged
  UNION ALL SELECT 5, 'impute', merged.n, 8, 0 FROM merged
  UNION ALL SELECT 6, 'drop_undated', merged.dated, 8, merged.n - merged.dated FROM merged
  UNION ALL SELECT 7, 'features', merged.dated, 10 + vocab.v, 0 FROM merged, vocab)
"""
