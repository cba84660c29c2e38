"""Building blocks for the reference SQL texts (DuckDB dialect) kept beside the queries.

The texts state what each query returns in plain SQL over the raw tables; the
test suite runs them in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from tracklens import catalog

# Unicode white space as an RE2 character class (same set as the Spark expression).
_WS = ("[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
       "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def normalize_sql(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '^{_WS}+|{_WS}+$', '', 'g')"


def rounded_mean_sql(expr: str, decimals: int, mode: str = "half_even", integral: bool = False) -> str:
    """Exact mean rounded to `decimals`, decided in 128-bit integers (DuckDB)."""
    k = 0 if integral else 12
    if integral:
        s = f"SUM(CAST({expr} AS HUGEINT))"
    else:
        s = f"SUM(CAST(CAST({expr} AS DECIMAL(38,12)) * 1000000000000 AS HUGEINT))"
    if decimals > k:
        s = f"({s} * {10 ** (decimals - k)})"
    n = f"COUNT({expr})"
    d = f"(CAST({n} AS HUGEINT) * {10 ** max(k - decimals, 0)})"
    r = f"((({s}) % {d} + {d}) % {d})"
    q = f"((({s}) - {r}) // {d})"
    if mode == "half_even":
        up = f"(2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 <> 0))"
    else:
        up = f"(2 * {r} > {d} OR (2 * {r} = {d} AND ({s}) >= 0))"
    return (f"CASE WHEN {n} > 0 THEN CAST(CASE WHEN {up} THEN {q} + 1 ELSE {q} END AS DOUBLE)"
            f" / {float(10 ** decimals)} END")


def is_nan_sql(c: str) -> str:
    """NaN test by text: DuckDB may fold isnan() to false from Parquet statistics that leave NaN out."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def _nan_null(c: str) -> str:
    return f"CASE WHEN {is_nan_sql(c)} THEN NULL ELSE {c} END"


def _clip(c: str, lo, hi) -> str:
    return f"CASE WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END"


_RAW_SELECT = ", ".join(
    ["row_id"]
    + [(f"{_nan_null(c)} AS {c}" if c in catalog.DOUBLE_COLUMNS else c) for c in catalog.RAW_DATA_COLUMNS]
    + ["source_file", "landed_at"]
)

_REASON = (
    "CASE WHEN track_name IS NULL OR artists IS NULL OR track_genre IS NULL OR popularity IS NULL "
    "THEN 'null_required' WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'bad_duration' "
    f"WHEN duration_ms > {catalog.MAX_DURATION_MS} THEN 'too_long' END"
)


def _clean_select() -> str:
    out = []
    for c in catalog.CLEAN_COLUMNS:
        if c == "popularity":
            out.append(f"CAST({_clip('popularity', 0, 100)} AS INTEGER) AS popularity")
        elif c == "explicit":
            out.append("CAST(explicit AS INTEGER) AS explicit")
        elif c in catalog.UNIT_FEATURES:
            out.append(f"{_clip(c, '0.0', '1.0')} AS {c}")
        elif c == "track_genre":
            out.append(f"{normalize_sql('track_genre')} AS track_genre")
        elif c == "duration_min":
            out.append("round_even(CAST(duration_ms AS DOUBLE) / 60000.0::DOUBLE * 100.0::DOUBLE, 0)"
                       " / 100.0::DOUBLE AS duration_min")
        elif c == "is_hit":
            out.append(f"CASE WHEN popularity >= {catalog.HIT_THRESHOLD} THEN 1 ELSE 0 END AS is_hit")
        else:
            out.append(c)
    return ", ".join(out)


# Common table expressions: raw (NaN as NULL), listings (first listing per
# track with its reject reason) and clean (the published clean tracks).
CLEAN_CTES = f"""raw AS (
  SELECT {_RAW_SELECT} FROM track_rows
), listings AS (
  SELECT *, {_REASON} AS reason FROM raw
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_id) = 1
), clean AS (
  SELECT {_clean_select()} FROM listings WHERE reason IS NULL
)"""


def with_clean(select: str) -> str:
    """A full SQL text: the cleaning CTEs followed by `select` (which may add CTEs after a comma)."""
    return f"WITH {CLEAN_CTES}\n{select}"
