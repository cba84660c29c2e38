"""Intermediate tables of a job: written once to the shared work folder, read back, removed after use."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tracklens.session import work_dir

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


@contextmanager
def shuffle_files_removed(spark: SparkSession):
    """Queries that run inside drop their shuffle files as soon as each has ended, not when the driver collects garbage.

    This holds for data frames made inside too: Spark decides when it makes one, not when it runs it.
    """
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)


@contextmanager
def small_batches(spark: SparkSession):
    """Queries that run inside hand rows to Python in batches of about BATCH_BYTES, however long the texts are.

    Else only the number of rows limits a batch, which Spark and the Python worker both hold. A limit already set is kept.
    """
    unset = spark.conf.get(_BATCH_LIMIT, None) is None
    if unset:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(_BATCH_LIMIT)


class Scratch:
    """Tables of one run of a job, in a new folder under `spark.checkpoint.dir`.

    A table cuts the lineage: a lost executor costs the running step only.
    `drop` removes a table that nothing reads any more; the rest goes when the
    application ends. Only folders made here are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, "scratch", f"{job}-{uuid.uuid4().hex}")
        folder, files = self._at(self.root)
        files.deleteOnExit(folder)

    def _at(self, path: str):
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def save(self, df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
        """Write `df` as table `name` and return the table."""
        path = f"{self.root}/{name}"
        with shuffle_files_removed(self.spark), small_batches(self.spark):
            df.select("*").write.option("compression", codec).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            folder, files = self._at(f"{self.root}/{name}")
            files.delete(folder, True)
