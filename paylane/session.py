"""Spark session settings and the shared working folder.

Jobs that write sinks or cut lineage need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; the
library only creates its own scratch folder when the session runs in local
mode and no checkpoint folder is set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that every paylane session wants: UTC wall time, adaptive
# execution with skew handling, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For steps that pass whole texts through Python. Spark and each worker hold a batch several times over,
# and the usual 10,000 rows of long texts take hundreds of megabytes outside the heap.
TEXT_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def build_session(master: str | None = None, app_name: str = "paylane",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one if unset.

    A cluster must name ``spark.checkpoint.dir``; a scratch folder under the
    system temp directory is only made for local-mode sessions.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    current = tempfile.mkdtemp(prefix="paylane-checkpoints-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder for one run of a named job under the shared folder.

    Spark's writers create the folder on the file system the path belongs to.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/paylane-runs/{name}/{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Hold SQL settings while a plan is made and run, then restore the session's own."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Staging:
    """Intermediate Parquet tables of one run, in a folder of its own under the shared folder.

    Writing a table and reading it back cuts its lineage, so a lost executor costs one stage and
    not the whole job, and gives Spark the table's true size for choosing joins. ``drop`` removes
    tables that later steps no longer read.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.path = work_dir(spark, name)
        self._made: set[str] = set()

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under a new name and return it as read from there."""
        if name in self._made:
            raise ValueError(f"table {name} was already staged")
        df.write.parquet(f"{self.path}/{name}")
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run staged."""
        for name in names:
            self._made.remove(name)
            delete_path(self.spark, f"{self.path}/{name}")


def write_single_file(rows: DataFrame, path: str, file_format: str, **options: str) -> str:
    """Write a DataFrame as one new file at ``path``; its rows stream through a single writer."""
    spark, parts = rows.sparkSession, f"{path}.parts-{uuid.uuid4().hex}"
    rows.coalesce(1).write.format(file_format).options(**options).save(parts)
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(parts).getFileSystem(spark._jsc.hadoopConfiguration())
    part = next(f.getPath() for f in files.listStatus(hadoop.Path(parts)) if f.getPath().getName().startswith("part-"))
    if not files.rename(part, hadoop.Path(path)):
        raise FileExistsError(path)
    delete_path(spark, parts)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that its path belongs to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder through the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
