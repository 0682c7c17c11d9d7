"""Column expressions shared by the operators.

All are built from Spark's built-in functions so that they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def in_force(valid_from: Column, valid_to: Column, is_active: Column, as_of) -> Column:
    """Active row whose inclusive interval contains ``as_of`` (a date, string or column).

    A null flag or null start drops the row; a null end is open-ended.
    """
    d = as_of if isinstance(as_of, Column) else as_date(as_of)
    return (F.coalesce(is_active, F.lit(False)) & (valid_from <= d)
            & (valid_to.isNull() | (valid_to >= d)))


def overlaps_range(valid_from: Column, valid_to: Column, is_active: Column,
                   start, end) -> Column:
    """Active row whose inclusive interval shares at least one day with [start, end]
    (dates, strings or columns)."""
    lo = start if isinstance(start, Column) else as_date(start)
    hi = end if isinstance(end, Column) else as_date(end)
    return (F.coalesce(is_active, F.lit(False)) & (valid_from <= hi)
            & (valid_to.isNull() | (valid_to >= lo)))


def in_year(date_col: Column, year: int) -> Column:
    """``date_col`` falls in calendar ``year``.

    Written as a date range (not ``year(d) = y``) so Parquet min/max
    statistics can prune row groups.
    """
    return (date_col >= as_date(f"{year:04d}-01-01")) & (date_col <= as_date(f"{year:04d}-12-31"))


def wildcard_allows(rule_value: Column, value: Column) -> Column:
    """A null rule value is a wildcard; otherwise the values must be equal.

    A null on the value side is never a wildcard and matches only a null rule.
    """
    return rule_value.isNull() | (rule_value == value)


def has_all_options(required: Column, installed: Column) -> Column:
    """Every required option occurs among the installed ones.

    Null lists count as empty; order and repeats are ignored; a null element
    is met only by a null element (``array_except`` treats nulls as equal).
    The size test short-circuits the common case of no requirement.
    """
    req = F.coalesce(required, F.array().cast("array<string>"))
    inst = F.coalesce(installed, F.array().cast("array<string>"))
    return (F.size(req) == 0) | (F.size(F.array_except(req, inst)) == 0)


def option_bits(options: Column) -> Column:
    """One of 64 bits, chosen by hash, for every option in a list (a null element has a bit too).

    A list can only hold all options of another if it has all of the other's
    bits, which is much cheaper to test than :func:`has_all_options`.
    """
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(x), F.lit(64)).cast("int"))
    return F.aggregate(options, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(bit(x)))


def pair_hash(*cols: str | Column) -> Column:
    """Deterministic 64-bit hash of values, independent of row order and partitioning."""
    return F.xxhash64(*cols)


def hash_selects(modulus: int, *cols: str | Column) -> Column:
    """Repeatable 1-in-``modulus`` selection by key: ``pmod(xxhash64(keys), n) = 0``."""
    return F.pmod(pair_hash(*cols), F.lit(modulus)) == 0


def share_pct(sales: Column, potential: Column) -> Column:
    """``100 * sales / potential`` when sales is known and potential positive, else null."""
    return F.when(sales.isNotNull() & (potential > 0),
                  F.lit(100.0) * sales / potential)


def smape_term(actual: Column, forecast: Column) -> Column:
    """One sMAPE term ``2|y - f| / (|y| + |f|)``; a 0/0 term counts as 0."""
    denom = F.abs(actual) + F.abs(forecast)
    return F.when(denom == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * F.abs(actual - forecast) / denom)
