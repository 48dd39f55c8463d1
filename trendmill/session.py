"""Session helpers: the shared work folder that jobs write intermediate tables to."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder that jobs may write to.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which all
    executors can reach.  A local session without that setting gets a fresh
    folder of its own; a cluster session without it is an error, since a
    machine-local folder is not visible to other executors.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="trendmill-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path under the work folder and return it read back.

    Later passes then start from the written table: the lineage (and any
    shuffle in it) is cut, a lost executor costs a re-read instead of a
    recomputation, and each pass reads only the columns it needs.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Numbers of the versions in ``folder``, and whether each is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = (status.getPath() for status in files.listStatus(path))
    marks = {p.getName(): files.exists(p.suffix("/_SUCCESS")) for p in found}
    return {int(name[2:]): done for name, done in marks.items() if re.fullmatch(r"v-\d+", name)}


def publish(df: DataFrame, folder: str, write: Callable[[DataFrame, str], None]) -> str:
    """Write ``df`` as the newest version of the table in ``folder`` and return its path.

    Readers ask ``current_version``, which names the newest version written to its end.
    So the new output takes the place of the old one at once and whole, a run that
    fails changes nothing, and jobs that still read the old version go on.  Nothing is
    deleted; remove old versions when no job needs them.
    """
    path = f"{folder}/v-{max(_versions(df.sparkSession, folder), default=0) + 1:06d}"
    write(df, path)
    return path


def current_version(spark: SparkSession, folder: str) -> str:
    """Path of the newest complete version in ``folder``."""
    complete = [number for number, done in _versions(spark, folder).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete version in {folder}")
    return f"{folder}/v-{max(complete):06d}"
