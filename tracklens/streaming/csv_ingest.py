"""Streaming ingest of CSV export files: parse, append good records, quarantine bad ones, exactly once.

Export files arrive as rows (one per file, with its whole text) in Parquet
files under a landing folder. The stream drops files whose id was already
ingested (streaming dedup state, one entry per file id), and each
micro-batch writes its parsed records and its rejects as the batch's own
partition of the raw and quarantine tables. A batch that is re-run after a
failure overwrites its own partition, so every file is appended once.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.session import work_dir
from tracklens.sources import csv_export as X

# Layout version of the ingest state; a new layout starts from a fresh folder.
STATE_VERSION = 2

EXPORT_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


class CsvIngest:
    """Raw and quarantine tables of ingested export files under `root`."""

    def __init__(self, root: str):
        self.root = root

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = X.parse_records(X.split_records(batch))
        opts = {"partitionOverwriteMode": "dynamic"}
        (parsed.where(F.col("reason").isNull()).select(*X.SCAN_COLUMNS).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").options(**opts).partitionBy("batch").parquet(os.path.join(self.root, "raw")))
        (parsed.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason")
         .withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").options(**opts).partitionBy("batch")
         .parquet(os.path.join(self.root, "quarantine")))

    def raw(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(os.path.join(self.root, "raw")).select(*X.SCAN_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(os.path.join(self.root, "quarantine")).select("file_id", "record_no", "reason")


def run_csv_ingest(spark: SparkSession, landing_dir: str, glob: str = "*.parquet", root: str | None = None,
                   max_files_per_trigger: int | None = None) -> CsvIngest:
    """Ingest every export file landed so far (Trigger.AvailableNow); a restart resumes where it stopped."""
    if root is None:
        tag = hashlib.sha1(f"{landing_dir}|{glob}".encode()).hexdigest()[:16]
        root = work_dir(spark, "streams", f"csv_ingest-v{STATE_VERSION}", tag)
    ingest = CsvIngest(root)
    reader = (spark.readStream.schema(EXPORT_FILE_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.parquet(landing_dir).dropDuplicates(["file_id"])
    q = (files.writeStream.foreachBatch(ingest.apply_batch)
         .option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return ingest
