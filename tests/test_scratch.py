"""Written intermediate tables leave no shuffle files behind and take little memory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tracklens.sources.scratch import Scratch


def test_shuffle_files_go_once_a_table_is_written(spark):
    held = lambda: sum(b.isShuffle() for b in _blocks(spark))
    counts = spark.range(10_000).selectExpr("id % 1000 as k").groupBy("k").count()
    before = held()
    saved = Scratch(spark, "test").save(counts, "counts")
    assert held() <= before
    assert saved.count() == 1000


def _blocks(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    found = manager.diskBlockManager().getAllBlocks()
    return [found.apply(i) for i in range(found.size())]


def test_long_texts_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes]), pa.array([len(batch)])], ["size", "n"])

    texts = spark.range(0, 600, 1, 1).select(F.repeat(F.lit("text "), 20_000).alias("text"))
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit, None)
    found = Scratch(spark, "batches").save(texts.mapInArrow(sizes, "size long, n long"), "sizes").agg(F.max("size"), F.sum("n")).first()
    assert found[0] < 10 << 20 and found[1] == 600
    assert spark.conf.get(limit, None) == before
