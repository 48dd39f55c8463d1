"""CSV exports: the raw catalog export (all text) and the cleaned feature table (typed).

CSV fields may hold commas, doubled quotes and line breaks inside quotes, so
reads use ``multiLine`` with ``"`` as the escape character, and writes keep
leading and trailing spaces (Spark's writer strips them by default).  A
multi-line CSV file cannot be split, so each file is read by one task; write
exports as many part files to keep the read parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmill.functions.text import null_if_na

# Column names of the raw catalog export, in export order; every column but
# ``id`` is text.
RAW_EXPORT_COLUMNS = (
    "id",
    "title",
    "vote_average",
    "vote_count",
    "status",
    "release_date",
    "revenue",
    "runtime",
    "adult",
    "backdrop_path",
    "budget",
    "homepage",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "tagline",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "keywords",
    "poster_path",
)

RAW_EXPORT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_EXPORT_COLUMNS[1:]]
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}


def _require_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        raise FileNotFoundError(f"input not found: {path}")


def na_to_null(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn whole-field missing-value tokens into NULL in every text column but ``keep``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name not in keep:
            cols.append(null_if_na(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_EXPORT_SCHEMA, multi_line: bool = True) -> DataFrame:
    """Read a raw catalog export with a declared schema: ``id`` as bigint, all else text.

    Text is kept exactly (no trimming); whole-field missing-value tokens become
    NULL.  Fails when the input does not exist.  ``multi_line=False`` lets
    Spark split large files across tasks, for exports known to have no line
    breaks inside fields.
    """
    _require_path(spark, path)
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return na_to_null(df)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a cleaned CSV table; types come from ``schema`` when given, else are inferred.

    Inference costs an extra pass over the files; pass the schema when it is known.
    """
    _require_path(spark, path)
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header at ``path``.

    Fields holding the delimiter, quotes or line breaks are quoted and quotes
    doubled; leading and trailing spaces are kept.  An existing folder is an
    error unless the caller passes ``mode="overwrite"`` to replace it.
    """
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
