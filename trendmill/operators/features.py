"""Feature operators: date parts, profit, genre tokens and indicators, the profit label,
rare-genre folding and vector assembly.

The steps that learn something from data are ``pyspark.ml`` Estimator/Model
pairs, so they compose in a ``Pipeline`` and are saved with it:

* ``GenreEncoder``      -- learns the sorted token vocabulary; writes one 0/1 column per token.
* ``ThresholdLabeler``  -- learns the median of a column; labels rows at or above it 1.
* ``RareCategoryFolder``-- learns which indicators are rare; adds one ``genre_rare`` flag.

Only the fitted state (a vocabulary, a number, a list of column names) is
brought to the driver.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.text import split_tokens
from trendmill.operators.quantiles import approx_medians, exact_medians
from trendmill.session import stage_table

GENRE_PREFIX = "genre_"
RARE_COLUMN = "genre_rare"
BASE_FEATURES = ("vote_average", "vote_count", "runtime")
# Columns removed before training: they leak the label or are not features.
LEAKAGE_COLUMNS = ("release_date", "revenue", "budget", "profit", "popularity", "month", "year")
LABEL = "trend"


def quoted(name: str) -> str:
    """A column name as Spark resolves it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def add_date_parts(df: DataFrame, date_column: str = "release_date") -> DataFrame:
    """Add ``year`` and ``month`` (1 to 12) of the date column, when it exists."""
    if date_column not in df.columns:
        return df
    return df.withColumns({"year": F.year(date_column), "month": F.month(date_column)})


def add_profit(df: DataFrame, revenue: str = "revenue", budget: str = "budget", out: str = "profit") -> DataFrame:
    """Add ``profit = revenue - budget`` when both columns exist; negative values are kept."""
    if revenue not in df.columns or budget not in df.columns:
        return df
    return df.withColumn(out, F.col(revenue).cast("double") - F.col(budget).cast("double"))


def token_rows(df: DataFrame, key: str, column: str = "genres") -> DataFrame:
    """One row per kept token: ``(key, pos, token)``, ``pos`` counting kept tokens from 1."""
    return df.select(key, F.posexplode(split_tokens(column)).alias("p", "token")).select(key, (F.col("p") + 1).cast("int").alias("pos"), "token")


def indicator_names(tokens: list[str], prefix: str = GENRE_PREFIX, reserved: tuple[str, ...] = (RARE_COLUMN,)) -> list[str]:
    """Column names ``<prefix><token>`` with the exact token, unique ignoring case.

    Of names that are equal ignoring case (``Drama`` and ``drama``), or equal to a
    reserved one, all but the first get a number that makes them differ from every other name.
    """
    used = {r.lower() for r in reserved}
    plain = Counter((prefix + tok).lower() for tok in tokens)
    names = []
    for tok in tokens:
        base = name = prefix + tok
        i = 1
        while name.lower() in used or (i > 1 and name.lower() in plain):
            i += 1
            name = f"{base}_{i}"
        used.add(name.lower())
        names.append(name)
    return names


def fit_vocabulary(df: DataFrame, column: str = "genres") -> list[str]:
    """Sorted distinct tokens of ``column`` (by Unicode code point, case-sensitive)."""
    return [r["token"] for r in distinct_tokens(df, column).orderBy("token").collect()]


def distinct_tokens(df: DataFrame, column: str = "genres") -> DataFrame:
    """Each different token of ``column`` once."""
    return df.select(F.explode(split_tokens(column)).alias("token")).distinct()


def numbered_tokens(df: DataFrame, column: str = "genres") -> DataFrame:
    """Rows ``(idx, token)``: the distinct tokens numbered from 0 in code-point order.

    Tokens are sorted in ranges and written with their range number, so that no
    task holds all of them; each range then starts counting where the ranges
    before it end.
    """
    ranges = distinct_tokens(df, column).repartitionByRange("token").withColumn("part", F.spark_partition_id())
    ranges = stage_table(ranges, "tokens")
    sizes = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("token")) - 1
    return ranges.join(starts, "part").select((F.col("start") + place).cast("int").alias("idx"), "token")


class GenreEncoder(Estimator, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the token vocabulary of a delimited text column (multi-label binarizer)."""

    def __init__(self, inputCol: str = "genres"):
        super().__init__()
        self._set(inputCol=inputCol)

    def _fit(self, dataset: DataFrame) -> "GenreEncoderModel":
        col = self.getInputCol()
        if col not in dataset.columns:
            return GenreEncoderModel(inputCol=col, vocabulary=[], outputCols=[])
        tokens = fit_vocabulary(dataset, col)
        return GenreEncoderModel(inputCol=col, vocabulary=tokens, outputCols=indicator_names(tokens))


class GenreEncoderModel(Model, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the text column with one 0/1 column per vocabulary token, in vocabulary order.

    A token repeated in a row still gives 1; empty text gives all zeros.
    """

    vocabulary = Param(Params._dummy(), "vocabulary", "sorted tokens", typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "indicator column per token", typeConverter=TypeConverters.toListString)

    def __init__(self, inputCol: str = "genres", vocabulary: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(inputCol=inputCol, vocabulary=list(vocabulary or []), outputCols=list(outputCols or []))

    def getVocabulary(self) -> list[str]:
        return self.getOrDefault(self.vocabulary)

    def getOutputCols(self) -> list[str]:
        return self.getOrDefault(self.outputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getInputCol()
        if col not in dataset.columns:
            return dataset
        tmp = "__tokens"
        with_tokens = dataset.withColumn(tmp, split_tokens(col))
        keep = [F.col(quoted(c)) for c in dataset.columns if c != col]
        indicators = [F.array_contains(F.col(tmp), t).cast("int").alias(n) for t, n in zip(self.getVocabulary(), self.getOutputCols())]
        return with_tokens.select(*keep, *indicators)


def encode_sparse(df: DataFrame, column: str = "genres", output: str = "genre_vector") -> tuple[DataFrame, list[str]]:
    """Add one sparse 0/1 vector with a place for each token, for vocabularies too wide for a column each.

    Returns the table and the token of each place, the most frequent first.
    """
    tokens = df.withColumn("__tokens", F.array_distinct(split_tokens(column)))
    counter = CountVectorizer(inputCol="__tokens", outputCol=output, binary=True, vocabSize=2**31 - 1).fit(tokens)
    return counter.transform(tokens).drop("__tokens"), counter.vocabulary


class GenreColumns(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Gives a table with genre texts the genre columns that a model was trained on.

    A column is 1 when a token of the text, in lower case and with ``_`` for blanks,
    equals its name after the prefix.  Order, case and repetition of tokens do not
    matter, and tokens without a column are ignored.
    """

    outputCols = Param(Params._dummy(), "outputCols", "genre columns to add", typeConverter=TypeConverters.toListString)

    def __init__(self, inputCol: str = "genres", outputCols: list[str] | None = None):
        super().__init__()
        self._set(inputCol=inputCol, outputCols=list(outputCols or []))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = F.transform(split_tokens(self.getInputCol()), lambda t: F.replace(F.lower(t), F.lit(" "), F.lit("_")))
        known = dataset.withColumn("__tokens", tokens)
        flags = {c: F.array_contains("__tokens", c.removeprefix(GENRE_PREFIX)).cast("int") for c in self.getOrDefault(self.outputCols)}
        return known.withColumns(flags).drop("__tokens")


def threshold_value(df: DataFrame, column: str, relative_error: float | None = None) -> float | None:
    """Median of ``column`` as an actual value: exact lower median, or approximate within ``relative_error``."""
    if relative_error is None:
        return exact_medians(df, [column], kind="lower")[column]
    return approx_medians(df, [column], relative_error)[column]


class ThresholdLabeler(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a median threshold of ``inputCol``; its model labels rows at or above it 1.

    ``relativeError`` 0 means the exact lower median; a positive value uses a
    quantile sketch with that rank error, as a single cheap pass.
    """

    relativeError = Param(Params._dummy(), "relativeError", "rank error of the median; 0 for exact", typeConverter=TypeConverters.toFloat)

    def __init__(self, inputCol: str = "profit", outputCol: str = LABEL, relativeError: float = 0.0):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, relativeError=relativeError)

    def _fit(self, dataset: DataFrame) -> "ThresholdLabelerModel":
        err = self.getOrDefault(self.relativeError)
        t = threshold_value(dataset, self.getInputCol(), err if err > 0 else None)
        if t is None:
            raise ValueError(f"cannot label: column {self.getInputCol()} has no values")
        return ThresholdLabelerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), threshold=float(t))


class ThresholdLabelerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """``outputCol`` = 1 when ``inputCol >= threshold``, else 0 (NULL gives 0)."""

    threshold = Param(Params._dummy(), "threshold", "label threshold", typeConverter=TypeConverters.toFloat)

    def __init__(self, inputCol: str = "profit", outputCol: str = LABEL, threshold: float = 0.0):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, threshold=threshold)

    def getThreshold(self) -> float:
        return self.getOrDefault(self.threshold)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), label_at_least(self.getInputCol(), self.getThreshold()))


def label_at_least(column: str, threshold: float) -> "F.Column":
    """1 when the column is at least ``threshold``, 0 when below it or NULL."""
    return F.when(F.col(column) >= F.lit(float(threshold)), 1).otherwise(0).cast("int")


def indicator_columns(df: DataFrame, prefix: str = GENRE_PREFIX, exclude: tuple[str, ...] = (RARE_COLUMN,)) -> list[str]:
    """Indicator columns of ``df`` in table order: names starting with ``prefix``."""
    return [c for c in df.columns if c.startswith(prefix) and c not in exclude]


def category_prevalence(df: DataFrame, columns: list[str], threshold: float = 0.05) -> DataFrame:
    """Rows ``(genre, n, ratio, is_rare)``: each indicator's sum over all rows, in one pass.

    ``is_rare`` is strict: a share of exactly ``threshold`` is not rare.
    """
    aggs = [F.count(F.lit(1)).alias("total")] + [F.coalesce(F.sum(F.col(quoted(c))), F.lit(0)).cast("long").alias(f"s{i}") for i, c in enumerate(columns)]
    stats = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("genre"), F.col(f"s{i}").alias("n")) for i, c in enumerate(columns)]))
    rows = stats.select("total", stacked.alias("g")).select("g.genre", "g.n", "total")
    ratio = F.try_divide(F.col("n").cast("double"), F.col("total").cast("double"))
    return rows.select("genre", "n", ratio.alias("ratio"), (ratio < F.lit(threshold)).alias("is_rare"))


class RareCategoryFolder(Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns which indicator columns are rare (share of all rows below ``threshold``)."""

    threshold = Param(Params._dummy(), "threshold", "share below which a category is rare", typeConverter=TypeConverters.toFloat)

    def __init__(self, inputCols: list[str] | None = None, outputCol: str = RARE_COLUMN, threshold: float = 0.05):
        super().__init__()
        self._set(outputCol=outputCol, threshold=threshold)
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> "RareCategoryFolderModel":
        cols = self.getInputCols() if self.isSet(self.inputCols) else indicator_columns(dataset)
        prevalence = category_prevalence(dataset, cols, self.getOrDefault(self.threshold))
        rare_set = {r["genre"] for r in prevalence.where("is_rare").select("genre").collect()}
        rare = [c for c in cols if c in rare_set]
        return RareCategoryFolderModel(inputCols=cols, outputCol=self.getOutputCol(), rareCols=rare)


class RareCategoryFolderModel(Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``outputCol`` = 1 when any rare indicator is set; no column when nothing is rare.

    The rare columns stay in the table; only the feature list drops them.
    """

    rareCols = Param(Params._dummy(), "rareCols", "rare indicator columns", typeConverter=TypeConverters.toListString)

    def __init__(self, inputCols: list[str] | None = None, outputCol: str = RARE_COLUMN, rareCols: list[str] | None = None):
        super().__init__()
        self._set(outputCol=outputCol, rareCols=list(rareCols or []))
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def getRareCols(self) -> list[str]:
        return self.getOrDefault(self.rareCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rare = self.getRareCols()
        if not rare:
            return dataset
        flags = F.array(*[F.col(quoted(c)) for c in rare])
        return dataset.withColumn(self.getOutputCol(), F.exists(flags, lambda x: x > 0).cast("int"))

    def feature_layout(self, base: tuple[str, ...] = BASE_FEATURES) -> list[str]:
        """Model features: the base columns, the non-rare indicators in table order, then the fold."""
        rare = set(self.getRareCols())
        kept = [c for c in self.getInputCols() if c not in rare]
        return list(base) + kept + ([self.getOutputCol()] if rare else [])


def assemble(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    """Add a feature vector built from ``features`` in order; NULL or text in a feature fails the job."""
    return vector_assembler(features, output).transform(df)


def vector_assembler(features: list[str], output: str = "features") -> VectorAssembler:
    """The stage that puts ``features`` into one vector, in order."""
    return VectorAssembler(inputCols=[quoted(c) if not c.isidentifier() else c for c in features], outputCol=output, handleInvalid="error")


def vector_as_array(column: str) -> "F.Column":
    """A vector column as ``array<double>``, JVM-side."""
    return vector_to_array(F.col(column))
