"""The exploration job: the data behind the catalog charts.

Charts are returned as tables, computed on Spark: the vote_average histogram
with a kernel density overlay, films per genre, and the vote scatter.  The
sampled variant draws a repeatable 1% sample by film id first; the other
reports use every row.

Each function taking ``(spark, data_dir)`` reads ``film_features`` from
``data_dir`` and returns one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators.explore import category_totals, histogram, kernel_density, multi_histogram
from trendmill.operators.features import indicator_columns
from trendmill.operators.sampling import bernoulli_sample
from trendmill.plans.cleaning import histogram_sql
from trendmill.plans.training import features_table, fit_folder

SAMPLE_FRACTION = 0.01
SEED = 42
MEASURES = ("vote_average", "vote_count", "runtime", "revenue", "budget", "popularity", "profit")


def vote_average_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal-width bins of vote_average over the observed range."""
    return histogram(features_table(spark, data_dir), "vote_average", 30)


def vote_average_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of vote_average on 200 points, with the histogram-scaled curve."""
    return kernel_density(features_table(spark, data_dir), "vote_average", 200, 30)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of every measure, counted in one pass."""
    return multi_histogram(features_table(spark, data_dir), list(MEASURES), 30)


def genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per genre indicator, plus the folded genre_rare when any genre is rare."""
    df = features_table(spark, data_dir)
    cols = indicator_columns(df)
    folder = fit_folder(df)
    totals = category_totals(folder.transform(df), cols + (["genre_rare"] if folder.getRareCols() else []))
    return totals


def film_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 1% sample of films (by a hash of the id)."""
    return bernoulli_sample(features_table(spark, data_dir), SAMPLE_FRACTION, SEED, "id")


def bernoulli_sample_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the 1% film sample."""
    return film_sample(spark, data_dir).select("id")


def vote_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vote_count, vote_average) of each sampled film."""
    return film_sample(spark, data_dir).select("id", "vote_count", "vote_average")


def explore_feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chart data of the 1% film sample as rows ``(chart, item, x, y)``."""
    return chart_data(features_table(spark, data_dir), SAMPLE_FRACTION, SEED)


def chart_data(df: DataFrame, fraction: float | None = SAMPLE_FRACTION, seed: int = SEED, key: str = "id") -> DataFrame:
    """Rows ``(chart, item, x, y)`` of the four exploration charts over a keyed sample of ``df``.

    Charts: ``histogram`` (item = bin, x = lower edge, y = count),
    ``density`` (item = grid point, x, y = histogram-scaled density),
    ``genre`` (item = indicator column, y = its sum) and ``scatter``
    (item = id, x = vote_count, y = vote_average).  Counts are over the sample,
    not scaled up.  ``fraction=None`` uses every row.  A sample (small by
    construction) is persisted once for the four charts.
    """
    sample = df if fraction is None else bernoulli_sample(df, fraction, seed, key).persist()
    hist = histogram(sample, "vote_average", 30).select(
        F.lit("histogram").alias("chart"), F.col("bin").cast("string").alias("item"), F.col("lo").alias("x"), F.col("n").cast("double").alias("y")
    )
    dens = kernel_density(sample, "vote_average", 200, 30).select(
        F.lit("density").alias("chart"), F.col("idx").cast("string").alias("item"), F.col("x"), F.col("scaled").alias("y")
    )
    genres = category_totals(sample, indicator_columns(sample)).select(
        F.lit("genre").alias("chart"), F.col("genre").alias("item"), F.lit(None).cast("double").alias("x"), F.col("n").cast("double").alias("y")
    )
    scatter = sample.select(
        F.lit("scatter").alias("chart"), F.col("id").cast("string").alias("item"), F.col("vote_count").alias("x"), F.col("vote_average").alias("y")
    )
    return hist.unionByName(dens).unionByName(genres).unionByName(scatter)


# ---------------------------------------------------------------- reference SQL
#
# The reports above restated in plain SQL (DuckDB dialect, tables registered as
# views under their names), used as independent checks of the Spark jobs.


VOTE_AVERAGE_HISTOGRAM_SQL = histogram_sql("vote_average")

MEASURE_HISTOGRAMS_SQL = " UNION ALL ".join(f"({histogram_sql(m, measure=m)})" for m in MEASURES)

def density_sql(column: str = "vote_average", table: str = "film_features") -> str:
    """Gaussian kernel density of ``column`` on 200 points (Scott bandwidth), scaled by n * range / 30."""
    return f"""
WITH st AS (SELECT count({column}) AS n, stddev_samp({column}) AS s, min({column}) AS lo, max({column}) AS hi FROM {table}),
p AS (SELECT n, s * pow(n, -0.2) AS h, lo, hi, (hi - lo) / 199 AS step FROM st WHERE n >= 2 AND s > 0),
g AS (SELECT CAST(k AS INTEGER) AS idx, lo + k * step AS x, n, h, lo, hi FROM p, range(200) t(k)),
d AS (SELECT idx, x, n, lo, hi, sum(exp(-pow(x - f.dv, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
      FROM g, (SELECT {column} AS dv FROM {table}) f WHERE f.dv IS NOT NULL GROUP BY idx, x, n, h, lo, hi)
SELECT idx, x, density, density * n * (hi - lo) / 30 AS scaled FROM d
"""


VOTE_AVERAGE_DENSITY_SQL = density_sql()

_GENRES = (
    "genre_action", "genre_adventure", "genre_animation", "genre_comedy", "genre_crime", "genre_documentary", "genre_drama",
    "genre_family", "genre_fantasy", "genre_history", "genre_horror", "genre_music", "genre_mystery", "genre_romance",
    "genre_science_fiction", "genre_thriller", "genre_tv_movie", "genre_war", "genre_western",
)

GENRE_TOTALS_SQL = (
    " UNION ALL ".join(f"SELECT '{g}' AS genre, CAST(coalesce(sum({g}), 0) AS BIGINT) AS n FROM film_features" for g in _GENRES)
    + " UNION ALL SELECT 'genre_rare', CAST(count(*) AS BIGINT) FROM film_features, ("
    + "SELECT " + ", ".join(f"sum({g}) / count(*) < 0.05 AS r_{g}" for g in _GENRES) + " FROM film_features) r WHERE "
    + " OR ".join(f"(r_{g} AND {g} > 0)" for g in _GENRES)
    + " HAVING (SELECT " + " OR ".join(f"sum({g}) / count(*) < 0.05" for g in _GENRES) + " FROM film_features)"
)

BERNOULLI_SAMPLE_FILMS_SQL = "SELECT id FROM film_features WHERE ('0x' || substr(md5('42:sample:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296 < 0.01"

VOTE_SCATTER_SAMPLE_SQL = (
    "SELECT id, vote_count, vote_average FROM film_features "
    "WHERE ('0x' || substr(md5('42:sample:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296 < 0.01"
)

_SAMPLED = "(SELECT * FROM film_features WHERE ('0x' || substr(md5('42:sample:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296 < 0.01) s"

# Chart data of the 1% sample: histogram, scaled density, genre sums and the scatter.
EXPLORE_FEATURE_SAMPLE_SQL = (
    f"SELECT 'histogram' AS chart, CAST(bin AS VARCHAR) AS item, lo AS x, CAST(n AS DOUBLE) AS y FROM ({histogram_sql('vote_average', _SAMPLED)})"
    f" UNION ALL SELECT 'density', CAST(idx AS VARCHAR), x, scaled FROM ({density_sql('vote_average', _SAMPLED)})"
    + "".join(f" UNION ALL SELECT 'genre', '{g}', NULL, CAST(coalesce(sum({g}), 0) AS DOUBLE) FROM {_SAMPLED}" for g in _GENRES)
    + f" UNION ALL SELECT 'scatter', CAST(id AS VARCHAR), vote_count, vote_average FROM {_SAMPLED}"
)
