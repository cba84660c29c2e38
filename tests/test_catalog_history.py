"""The change log against clean catalogs built day by day, and keys of artist names. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from tracklens.functions.columns import name_set_key
from tracklens.operators.cleaning import clean_tracks
from tracklens.plans import catalog_history as H
from tracklens.sources.tables import read_track_rows


def _catalog(raw) -> dict:
    return {r["track_id"]: tuple(r) for r in clean_tracks(raw).collect()}


def _applied(changes: list, table: dict) -> dict:
    table = dict(table)
    for r in changes:
        if r["change"] == "removed":
            assert r["track_id"] in table and all(v is None for k, v in r.asDict().items() if k not in ("landing_day", "change", "track_id"))
            del table[r["track_id"]]
        else:
            assert (r["track_id"] in table) == (r["change"] == "updated") and table.get(r["track_id"]) != tuple(r)[2:]
            table[r["track_id"]] = tuple(r)[2:]
    return table


def test_written_change_log_gives_the_clean_catalog(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        changes = sorted(H.catalog_change_feed(spark, tables).collect(), key=lambda r: r["landing_day"])
        assert _applied(changes, {}) == _catalog(read_track_rows(spark, tables))


def test_spellings_of_the_same_artists_share_a_key(spark):
    names = ["Bo;Ana", "ana;BO", "Ana; Bo\u00a0", "Ana;Bo;", "An a;Bo", "ÉMILE;ana", "émile ;Ana", "Ana;Ana;Bo"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(name_set_key("n")).collect()]
    assert keys == ["ana;bo"] * 3 + [";ana;bo", "an a;bo", "ana;émile", "ana;émile", "ana;ana;bo"]
