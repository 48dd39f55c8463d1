"""Cleaning operators: tolerant column drops, lenient typing, de-duplication and gap filling.

Every step is tolerant of the input's shape: a step whose column is absent is
skipped, and columns the rules do not know pass through unchanged.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.parsing import lenient_date, lenient_double
from trendmill.operators.quantiles import exact_medians

# Descriptive columns of the catalog export that the cleaner removes.
DESCRIPTIVE_COLUMNS = (
    "id",
    "title",
    "status",
    "adult",
    "backdrop_path",
    "homepage",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "poster_path",
    "tagline",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "keywords",
)

# The six measures, parsed as doubles and gap-filled with their medians.
MEASURE_COLUMNS = ("revenue", "budget", "vote_average", "vote_count", "runtime", "popularity")

# Order of the cleaned columns in every output table.
CLEANED_ORDER = ("vote_average", "vote_count", "release_date", "revenue", "runtime", "budget", "popularity")

DATE_COLUMN = "release_date"
GENRES_COLUMN = "genres"


def drop_columns(df: DataFrame, columns: tuple[str, ...] = DESCRIPTIVE_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove whichever of ``columns`` exist, except those in ``keep`` (e.g. a row key)."""
    return df.drop(*[c for c in columns if c in df.columns and c not in keep])


def coerce_types(df: DataFrame, measures: tuple[str, ...] = MEASURE_COLUMNS, date_column: str = DATE_COLUMN) -> DataFrame:
    """Parse the measures as doubles and the date as a date, leniently; other columns unchanged."""
    exprs = []
    for c in df.columns:
        if c in measures:
            exprs.append(lenient_double(c).alias(c))
        elif c == date_column:
            exprs.append(lenient_date(c).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def order_cleaned(df: DataFrame, key: str | None = "id") -> DataFrame:
    """Put the key first, then the known cleaned columns in their usual order, then the rest."""
    known = [c for c in CLEANED_ORDER if c in df.columns]
    head = [key] if key and key in df.columns else []
    rest = [c for c in df.columns if c not in known and c not in head]
    return df.select(*head, *known, *rest)


def merge_duplicates(df: DataFrame, key: str = "id") -> DataFrame:
    """Merge rows equal in every column but ``key`` (NULL equals NULL), keeping the smallest key.

    Partial aggregation merges copies before the shuffle, so a hot group of
    copies costs one row per task, not one row per copy.
    """
    content = [c for c in df.columns if c != key]
    if key not in df.columns:
        return df.dropDuplicates()
    merged = df.groupBy(*content).agg(F.min(key).alias(key))
    return merged.select(key, *content)


def drop_missing(df: DataFrame, columns: tuple[str, ...] = (DATE_COLUMN,)) -> DataFrame:
    """Drop rows where any of ``columns`` (those present) is NULL."""
    present = [c for c in columns if c in df.columns]
    return df.dropna(subset=present) if present else df


def fill_constant(df: DataFrame, column: str = GENRES_COLUMN, value: str = "") -> DataFrame:
    """Replace NULL in ``column`` (when present) with ``value``."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the exact median of each input column; its model fills NULLs with them.

    Columns absent from the fitting data are skipped.  A column without any
    value has no median and stays NULL.
    """

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(inputCols=list(inputCols) if inputCols is not None else list(MEASURE_COLUMNS))

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = [c for c in self.getInputCols() if c in dataset.columns]
        medians = exact_medians(dataset, cols, kind="interpolated")
        return MedianImputerModel(inputCols=cols, medians=[math.nan if medians[c] is None else float(medians[c]) for c in cols])


class MedianImputerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULLs of each column with its fitted median; other values and columns unchanged."""

    medians = Param(Params._dummy(), "medians", "fitted median per input column (NaN when none)", typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCols: list[str] | None = None, medians: list[float] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if medians is not None:
            self._set(medians=list(medians))

    def median_map(self) -> dict[str, float | None]:
        return {c: (None if math.isnan(m) else m) for c, m in zip(self.getInputCols(), self.getOrDefault(self.medians))}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = {}
        for c, m in self.median_map().items():
            if c in dataset.columns and m is not None:
                fills[c] = F.coalesce(F.col(c).cast("double"), F.lit(float(m)))
        return dataset.withColumns(fills) if fills else dataset
