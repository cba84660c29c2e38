"""Streaming upkeep: multi-batch arrival, displacement by earlier listings, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from tracklens.plans.analytics import kpi_summary_of
from tracklens.streaming.csv_ingest import run_csv_ingest


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_csv_stream_ingests_each_file_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    header = ",track_id,artists,album_name,track_name,popularity,duration_ms,explicit,danceability,energy,key," \
             "loudness,mode,speechiness,acousticness,instrumentalness,liveness,valence,tempo,time_signature,track_genre"
    body = header + "\n0,x1,Band,LP,Song,10,1000,False,0.1,0.2,1,-5.0,1,0.1,0.1,0.0,0.1,0.5,100.0,4,pop\n"
    t = dt.datetime(2026, 3, 3)
    files = spark.createDataFrame([(7, "f.csv", t, body)], "file_id long, file_name string, exported_at timestamp, "
                                                          "body string")
    files.write.parquet(os.path.join(landing, "a"))
    run_csv_ingest(spark, landing, root=state)
    # the same export file delivered again, then a restart
    files.write.parquet(os.path.join(landing, "b"))
    ingest = run_csv_ingest(spark, landing, root=state)
    assert ingest.raw(spark).count() == 1
