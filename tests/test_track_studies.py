"""Effects within groups against a fit with one column per group value, and nearest rows against all distances. All rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from tracklens.operators import group_effects
from tracklens.operators.group_effects import effects_within_groups
from tracklens.plans.cleaning_jobs import clean_tracks
from tracklens.sources.scratch import Scratch


def _effects(spark, rows, features=("a", "b", "c")):
    frame = spark.createDataFrame(rows, "artist string, genre string, y double, " + ", ".join(f"{f} double" for f in features))
    return {r["feature"]: (r["coefficient"], r["effect"]) for r in effects_within_groups(frame, list(features), "y", "artist", "genre", Scratch(spark, "test")).collect()}


def _by_dummies(rows) -> np.ndarray:
    groups = [sorted({r[k] for r in rows}) for k in (0, 1)]
    x = np.array([[*r[3:], *(r[0] == a for a in groups[0]), *(r[1] == g for g in groups[1])] for r in rows], float)
    return np.linalg.lstsq(x, np.array([r[2] for r in rows]), rcond=None)[0][:len(rows[0]) - 3]


def _rows(draw) -> list[tuple]:
    out = []
    for _ in range(400):
        # A few genres are linked with no other genre through an artist.
        artist = int(draw.zipf(1.5)) % 60
        genre = f"own{artist}" if artist % 9 == 8 else f"g{draw.integers(5)}"
        a, b, c = draw.normal(size=3) + [artist / 10, len(genre), 0]
        out.append((f"artist {artist}", genre if genre != "g3" else "", *map(float, (3 * a - b + artist + draw.normal(), a, b, 1000 * c))))
    return out


def test_effects_equal_a_fit_with_a_column_for_each_group(spark):
    rows = _rows(np.random.default_rng(3))
    found = _effects(spark, rows)
    assert [found[f][0] for f in "abc"] == pytest.approx(_by_dummies(rows), rel=1e-8)
    assert [found[f][1] for f in "abc"] == pytest.approx(_by_dummies(rows) * np.std([r[3:] for r in rows], 0), rel=1e-8)
    # Numbers added to all rows, and an artist with a single row, change nothing.
    moved = [(r[0], r[1], r[2] + 50, r[3] - 1000, r[4], r[5]) for r in rows] + [("once", "g1", -900.0, 5.0, 80.0, 1.0)]
    assert [_effects(spark, moved)[f][0] for f in "abc"] == pytest.approx([found[f][0] for f in "abc"], rel=1e-7)


def test_effects_that_the_rows_leave_open_are_null(spark, monkeypatch):
    rows = [(*r[:4], r[4], 0.1, 2 * r[4] + 1, float(len(r[0])) / 3) for r in _rows(np.random.default_rng(4))]
    rows += [("x", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("x", "g1", float("nan"), 1.0, 1.0, 1.0, 1.0, 1.0)]
    found = _effects(spark, rows, ("a", "b", "constant", "twice_b", "of_artist"))
    assert {f for f, (c, e) in found.items() if c is None and e is None} == {"b", "constant", "twice_b", "of_artist"}
    assert found["a"][0] == pytest.approx(_by_dummies([r[:5] for r in rows[:-2]])[0], rel=1e-8)
    assert _effects(spark, [], ("a",)) == {"a": (None, None)} == _effects(spark, [("x", "g", 1.0, 2.0)], ("a",))
    monkeypatch.setattr(group_effects, "MOST_VALUES", 3)
    with pytest.raises(ValueError):
        _effects(spark, rows, ("a", "b", "constant", "twice_b", "of_artist"))


def _check_nearest(found: list, points: dict, k: int) -> None:
    ids = sorted(points)
    x = np.array([points[i] for i in ids], float)
    lists = {i: [] for i in ids}
    for r in sorted(found, key=lambda r: r["rank"]):
        lists[r[0]].append(r)
    for i, key in enumerate(ids):
        true = np.sort(np.delete(np.sqrt(((x - x[i]) ** 2).sum(1)), i))[:k]
        own = lists[key]
        assert [r["rank"] for r in own] == list(range(1, len(true) + 1))
        assert [r["distance"] for r in own] == pytest.approx(true, abs=1e-12)
        assert len({r["similar_id"] for r in own} - {key}) == len(own)
        assert [np.sqrt(((x[i] - points[r["similar_id"]]) ** 2).sum()) for r in own] == pytest.approx(true, abs=1e-12)
