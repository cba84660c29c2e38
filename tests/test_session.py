"""The shared work folder follows the session's checkpoint setting."""

from __future__ import annotations

from tracklens.session import work_dir


def test_work_dir_lives_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert base
    assert work_dir(spark, "outputs", "job").startswith(base.rstrip("/"))
