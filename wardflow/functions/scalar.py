"""Date, number and code-list expressions (``Column -> Column``), all native Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point with digits, or a point
# with digits ('12', '12.0', '-3', '.5').
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_at_event(dob: Column | str, ts: Column | str, cap: int = 89) -> Column:
    """Calendar-year difference ``year(ts) - year(dob)``; ``cap`` or more becomes ``cap``.

    Month and day are ignored on purpose (born 2000-12-31, seen 2001-01-01 gives 1).
    Negative differences and missing dates give null.
    """
    years = (F.year(_col(ts)) - F.year(_col(dob))).cast("bigint")
    return F.when(years < 0, F.lit(None).cast("bigint")).when(years >= cap, F.lit(cap).cast("bigint")).otherwise(years)


def coerce_decimal(value: Column | str) -> Column:
    """Parse a reported value as a number after trimming white space; null if not plain decimal."""
    v = F.regexp_replace(_col(value), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    return F.when(v.rlike(DECIMAL), v.try_cast("double"))


def coerce_integer(value: Column | str) -> Column:
    """Read integer-like values ('12', '12.0', 12.0) as bigint; anything else becomes null.

    ``try_cast('12.0' as bigint)`` is null, so values go through double first.
    """
    v = _col(value)
    as_double = v.cast("string").try_cast("double")
    whole = F.when((as_double == F.floor(as_double)) & ~F.isnan(as_double), as_double)
    return whole.try_cast("bigint")


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; apply after replacing nulls, as ``least(NULL, hi)`` is ``hi``."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), c))


def abnormal_ratio(abnormal: Column | str, total: Column | str) -> Column:
    """Share of abnormal results, 0.0 for a zero or null input, clipped to [0, 1]."""
    ratio = F.coalesce(F.try_divide(_col(abnormal).cast("double"), _col(total).cast("double")), F.lit(0.0))
    ratio = F.when(F.isnan(ratio), F.lit(0.0)).otherwise(ratio)
    return clip(ratio, 0.0, 1.0)


def parse_code_list(codes: Column | str, sep: str = ",") -> Column:
    """Split a delimited code list, trim pieces, drop blanks, dedupe and sort ('b, a,,b' -> [a, b])."""
    pieces = F.split(F.coalesce(_col(codes), F.lit("")), sep)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", ""))
    kept = F.filter(trimmed, lambda p: F.length(p) > 0)
    return F.array_sort(F.array_distinct(kept))


def long_note_flag(tokens: Column | str, threshold: int = 512) -> Column:
    """1 when the token count reaches ``threshold``, else 0 (null counts as 0)."""
    return F.coalesce((_col(tokens) >= threshold).cast("smallint"), F.lit(0).cast("smallint"))
