"""Splitting, sampling and class rebalancing.

Every sampler takes an optional row ``key``.  With a key, each row's draw comes
from a hash of the seed and the key (``keyed_uniform``), so the result does not
depend on partitioning, row order or the engine.  Without a key, Spark's own
samplers are used; they are repeatable only for an unchanged data layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.hashing import keyed_uniform
from trendmill.functions.poisson import poisson_quantile


def split_label(key: str, train_fraction: float = 0.8, seed: int = 42) -> "F.Column":
    """``'train'`` when the key's uniform number is below ``train_fraction``, else ``'test'``."""
    return F.when(keyed_uniform(key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42, key: str | None = "id") -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets, ``train_fraction`` of rows going to training in expectation."""
    if key is None:
        train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
        return train, test
    u = keyed_uniform(key, seed)
    return df.where(u < F.lit(train_fraction)), df.where(u >= F.lit(train_fraction))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42, key: str | None = "id") -> DataFrame:
    """Keep each row with probability ``fraction``, independently."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(keyed_uniform(key, seed, "sample") < F.lit(fraction))


def class_counts(df: DataFrame, label: str = "trend", classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Rows ``(label, n)`` for each class, 0 for an absent class, counted in one pass."""
    stats = df.agg(*[F.count_if(F.col(label) == F.lit(k)).alias(f"n{k}") for k in classes])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).cast("int").alias(label), F.col(f"n{k}").alias("n")) for k in classes]))
    return stats.select(stacked.alias("s")).select(f"s.{label}", "s.n")


def count_classes(df: DataFrame, label: str = "trend") -> tuple[int, int]:
    """Row counts of class 0 and class 1."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")).first()
    return int(row["n0"]), int(row["n1"])


def resample_ratio(n0: int, n1: int) -> float:
    """Sampling rate for class 1 so that it reaches the size of class 0 in expectation."""
    if n0 == 0 or n1 == 0:
        raise ValueError(f"cannot rebalance: class 0 has {n0} rows and class 1 has {n1}")
    return n0 / n1


def copy_counts(lam: float, seed: int = 42, key: str = "id") -> "F.Column":
    """Copies of each row when sampling with replacement at rate ``lam``: a Poisson draw keyed by the row."""
    return poisson_quantile(keyed_uniform(key, seed, "resample"), lam)


def resample_with_replacement(df: DataFrame, lam: float, seed: int = 42, key: str | None = "id") -> DataFrame:
    """Sample rows with replacement at rate ``lam`` (which may exceed 1); a row may appear many times."""
    if key is None:
        return df.sample(withReplacement=True, fraction=lam, seed=seed)
    with_copies = df.withColumn("__copies", copy_counts(lam, seed, key))
    # array_repeat(x, 0) is empty, so rows drawn zero times disappear here.
    repeated = with_copies.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies"))))
    return repeated.drop("__copies", "__copy")


def rebalance(
    df: DataFrame,
    label: str = "trend",
    resample_label: int = 1,
    seed: int = 42,
    key: str | None = "id",
    only_if_minority: bool = False,
    counts: tuple[int, int] | None = None,
) -> tuple[DataFrame, dict]:
    """Resample the rows of ``resample_label`` towards the size of the other class.

    By default the class is always resampled, also when it is the larger one
    (it then shrinks).  With ``only_if_minority`` it is resampled only when it
    is the smaller class.  Raises when either class is empty.  Returns the new
    rows and a report of class sizes and the rate used.
    """
    n0, n1 = counts if counts is not None else count_classes(df, label)
    other = 1 - resample_label
    n_res, n_other = (n1, n0) if resample_label == 1 else (n0, n1)
    lam = resample_ratio(n_other, n_res)
    report = {"n0_before": n0, "n1_before": n1, "ratio": lam, "resampled": True}
    if only_if_minority and n_res >= n_other:
        report["resampled"] = False
        return df, report
    if key is None:
        sampled = resample_with_replacement(df.where(F.col(label) == F.lit(resample_label)), lam, seed, key)
        return df.where(F.col(label) == F.lit(other)).unionByName(sampled), report
    # one pass: rows of the other class have one copy each
    copies = F.when(F.col(label) == F.lit(other), 1).when(F.col(label) == F.lit(resample_label), copy_counts(lam, seed, key)).otherwise(0)
    return df.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).drop("__copy"), report
