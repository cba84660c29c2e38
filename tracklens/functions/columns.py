"""Column expressions used across the catalog jobs.

All of them are built from `pyspark.sql.functions`, so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when tidying text: the Unicode White_Space
# set plus the four ASCII separators (0x1C-0x1F) that Python's str.strip() removes.
WHITESPACE_CLASS = (
    "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
_OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Scale used to turn doubles into exact integers when averaging (12 decimals).
EXACT_SCALE = 12


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so comparisons and counts skip it."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip(c: str | Column, lo, hi) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (least/greatest would turn it into a bound)."""
    c = col_(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def ms_to_minutes(c: str | Column) -> Column:
    """Milliseconds to minutes, 2 decimals, half to even, in double arithmetic."""
    return F.rint(col_(c) / F.lit(60000.0) * F.lit(100.0)) / F.lit(100.0)


def flag(condition: Column) -> Column:
    """0/1 integer from a boolean condition; NULL stays NULL."""
    return condition.cast("int")


def normalize_text(c: str | Column) -> Column:
    """Lower-case (Unicode) and strip outer Unicode white space; inner text unchanged."""
    return F.regexp_replace(F.lower(col_(c)), _OUTER_WHITESPACE, "")


def name_set_key(c: str | Column, separator: str = ";") -> Column:
    """One key for all spellings of a joined list of names: case, outer white space and order of the names do not matter."""
    return F.array_join(F.array_sort(F.transform(F.split(col_(c), separator), normalize_text)), separator)


def utc_date(c: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(c)) / F.lit(86400)).cast("int"))


def keyword_tag(c: str | Column, keywords: Sequence[str], hit: str, miss: str) -> Column:
    """`hit` when the text contains any keyword as a substring, else `miss`."""
    c = col_(c)
    cond = None
    for k in keywords:
        term = c.contains(k)
        cond = term if cond is None else (cond | term)
    return F.when(cond, F.lit(hit)).otherwise(F.lit(miss))


def label_map(c: str | Column, labels: dict) -> Column:
    """Map codes to display labels; codes not in the map (and NULL) give NULL."""
    c = col_(c)
    out = None
    for code, text in labels.items():
        out = F.when(c == F.lit(code), F.lit(text)) if out is None else out.when(c == F.lit(code), F.lit(text))
    return out


def right_closed_bucket(c: str | Column, buckets: Iterable[tuple]) -> tuple[Column, Column]:
    """(order, label) of right-closed bins (lo, hi]; the first bin also holds its lower edge.

    `buckets` is a list of (order, label, lo, hi) with lo=None on the first bin, which
    then starts at 0. Values outside every bin get NULL.
    """
    c = col_(c)
    order = label = None
    for i, (o, name, lo, hi) in enumerate(buckets):
        cond = (c >= F.lit(0)) & (c <= F.lit(hi)) if lo is None else (c > F.lit(lo)) & (c <= F.lit(hi))
        if i == 0:
            order, label = F.when(cond, F.lit(o)), F.when(cond, F.lit(name))
        else:
            order, label = order.when(cond, F.lit(o)), label.when(cond, F.lit(name))
    return order, label


# ---------------------------------------------------------------------------
# Exact, reproducible rounded means
# ---------------------------------------------------------------------------

def _scaled_integer(c: Column, integral: bool) -> Column:
    """The value as an exact DECIMAL(38,0) integer: itself, or times 10^12 for doubles."""
    if integral:
        return c.cast("decimal(38,0)")
    return (c.cast(f"decimal(38,{EXACT_SCALE})") * F.lit(10**EXACT_SCALE)).cast("decimal(38,0)")


def exact_rounded_mean(c: str | Column, decimals: int, mode: str = "half_even",
                       integral: bool = False) -> Column:
    """Aggregate: mean of the non-null values, rounded exactly to `decimals`.

    A double sum depends on the order partitions are combined in, so the same
    data can round differently from run to run at a tie. Here the values are
    summed as exact decimal integers, the rounding is decided with integer
    arithmetic on sum and count, and only the rounded result becomes a double.
    `mode` is "half_even" or "half_up" (half away from zero). NULL when the
    group has no values.
    """
    c = col_(c)
    if mode not in ("half_even", "half_up"):
        raise ValueError(f"unknown rounding mode {mode!r}")
    k = 0 if integral else EXACT_SCALE
    if decimals > EXACT_SCALE:
        raise ValueError("decimals must not exceed the exact scale")
    # mean * 10^decimals = s / d, with s and d exact integers
    s = F.sum(_scaled_integer(c, integral))
    if decimals > k:
        s = (s * F.lit(10 ** (decimals - k))).cast("decimal(38,0)")
    n = F.count(c)
    d = (n.cast("decimal(38,0)") * F.lit(10 ** max(k - decimals, 0))).cast("decimal(38,0)")
    r = F.pmod(s, d)
    q = ((s - r) / d).cast("decimal(38,0)")
    twice = r * F.lit(2)
    if mode == "half_even":
        up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == F.lit(1)))
    else:
        up = (twice > d) | ((twice == d) & (s >= F.lit(0)))
    rounded = F.when(up, q + F.lit(1)).otherwise(q)
    return F.when(n > F.lit(0), rounded.cast("double") / F.lit(float(10**decimals)))


def small_lookup(small, keys: Sequence[str], values: Sequence[str]) -> Column:
    """A scalar subquery holding `small` as a map from struct(keys) to struct(values).

    For per-class constants (one row per class, or per class and feature)
    that every row of a large table needs: the map is computed once and
    handed to every task as a value, so no join, and no shuffle of the large
    side by a handful of keys, is needed. Only for inputs with a few rows.
    """
    entry = F.struct(F.struct(*[F.col(k) for k in keys]).alias("k"),
                     F.struct(*[F.col(v) for v in values]).alias("v"))
    return small.agg(F.map_from_entries(F.collect_list(entry))).scalar()


def exact_mean(c: str | Column, integral: bool = False) -> Column:
    """Aggregate: unrounded mean of the non-null values, NULL when there are none.

    The sum is exact (decimal integers), so the result is the exact mean
    rounded once to a double and does not depend on how partitions combine.
    """
    c = col_(c)
    k = 0 if integral else EXACT_SCALE
    s = F.sum(_scaled_integer(c, integral)).cast("double")
    n = F.count(c)
    return F.when(n > F.lit(0), s / (n.cast("double") * F.lit(float(10**k))))
