"""Cleaning rules on hand-built rows: dedup order, required fields, durations, clipping, genres."""

from __future__ import annotations
from tracklens.plans import cleaning_jobs


def test_a_profile_holds_the_values_of_one_column_at_a_time(spark, sf0001):
    plan = cleaning_jobs.raw_column_profile(spark, sf0001)._jdf.queryExecution().toString()
    assert "Expand" not in plan and "ReadSchema: struct<track_id:string>" in plan
