"""Column-level cleaning functions for delivered text, codes and dates.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
codegen; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, including no-break (U+00A0) and narrow no-break (U+202F)
# spaces that labs type as thousands separators.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WS = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def strip_ws(c: Column | str) -> Column:
    """Remove every Unicode white-space character (thousands separators)."""
    return F.regexp_replace(_col(c), _WS, "")


def parse_number(c: Column | str) -> Column:
    """Text to double: white space removed, decimal comma read as a point.

    Censored text (``<0,3``), ``N.D.`` or any other text that isn't a plain number gives null;
    that includes what a cast alone would take for one, such as ``5 d`` or ``NaN``.
    """
    cleaned = F.replace(strip_ws(c), F.lit(","), F.lit("."))
    return F.when(cleaned.rlike(_NUMBER), cleaned.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Text to long after removing white space; null when it is not an integer."""
    return strip_ws(c).try_cast("long")


def pad_code(c: Column | str, width: int = 8) -> Column:
    """Restore leading zeros of an all-digit code shorter than ``width``.

    Other codes (letters, already long enough, null) are returned unchanged, so a
    code is never truncated.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$") & (F.length(c) < width),
                  F.lpad(c, width, "0")).otherwise(c)


def parse_iso_or_day_first(c: Column | str) -> Column:
    """Dates delivered either as ``yyyy-mm-dd`` or as ``d/m/yyyy``.

    The shape is checked first so a day-first text is never read as ISO.
    """
    c = _col(c)
    iso = F.when(c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(c, "yyyy-M-d"))
    dmy = F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "d/M/yyyy"))
    return F.coalesce(iso, dmy)


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (UTC session)."""
    return F.timestamp_millis(_col(c))


def overlap_days(start: Column | str, end: Column | str,
                 lo: Column | str, hi: Column | str) -> Column:
    """Days of [start, end] inside [lo, hi], no day added.

    Null when an end is null, the interval is reversed or the overlap is negative;
    touching intervals give 0.
    """
    start, end, lo, hi = map(_col, (start, end, lo, hi))
    days = F.datediff(F.least(end, hi), F.greatest(start, lo))
    return F.when(start.isNull() | end.isNull() | (end < start) | (days < 0), F.lit(None)) \
        .otherwise(days)


def null_sentinel(c: Column | str, values: Iterable = (-999, 999)) -> Column:
    """Turn sentinel values (``-999`` not measured, ``999`` unknown) into null."""
    c = _col(c)
    return F.when(c.isin(list(values)), F.lit(None)).otherwise(c)


def has_member(array: Column | str, value: str) -> Column:
    """Whether an array holds ``value``; false (never null) for null or empty arrays."""
    return F.coalesce(F.array_contains(_col(array), F.lit(value)), F.lit(False))


def yes_no(c: Column | str) -> Column:
    """``oui``/``non`` in any case and padding to a nullable boolean."""
    v = F.lower(trim_ws(c))
    return F.when(v == "oui", F.lit(True)).when(v == "non", F.lit(False))


def format_number(c: Column | str) -> Column:
    """Doubles as text in shortest round-trip form, without a trailing ``.0``.

    Spark prints 5.0 as ``5.0``; published series print it as ``5``.
    """
    text = _col(c).cast("string")
    return F.regexp_replace(text, r"\.0$", "")


def derive_ratio(share_pct: Column | str, total: Column | str) -> Column:
    """``(100 - share) / 100 * total`` rounded half to even, as delivered formulas do."""
    return F.bround((F.lit(100.0) - _col(share_pct)) / F.lit(100.0) * _col(total), 0)
