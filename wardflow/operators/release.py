"""Which patient rows can leave the warehouse without anybody being recognised."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digit groups that stand alone, so that longer numbers and codes don't count.
_DIGITS = "(?<![0-9])[0-9]{{3}}-[0-9]{{{}}}-[0-9]{{4}}(?![0-9])"
RESIDUES = {
    "email": "[A-Za-z0-9]@[A-Za-z0-9]",
    "marker": r"\[\*\*",
    "phone": _DIGITS.format(3),
    "ssn": _DIGITS.format(2),
}


def identifier_residues(text: Column) -> Column:
    """Sorted kinds of identifiers that ``text`` still holds; none for null."""
    found = [F.when(text.rlike(pattern), F.lit(kind)) for kind, pattern in sorted(RESIDUES.items())]
    return F.array_compact(F.array(*found))


def mark_releasable(rows: DataFrame, attributes: Sequence[str], k: int) -> DataFrame:
    """Add ``patients`` and ``released`` to rows with ``subject_id`` and ``residues``.

    ``patients`` counts the distinct patients of the rows without residues that have the
    same ``attributes``, nulls being equal to each other. A row is released if it has no
    residues and at least ``k`` such patients, so whoever knows a patient's attributes finds
    ``k`` or more candidates among the released rows.
    """
    clean = F.size("residues") == 0
    groups = rows.groupBy(*attributes).agg(F.count_distinct(F.when(clean, F.col("subject_id"))).alias("patients"))
    same = reduce(Column.__and__, [F.col(f"r.{a}").eqNullSafe(F.col(f"g.{a}")) for a in attributes])
    return rows.alias("r").join(groups.alias("g"), same).select(
        "r.*", "g.patients", (clean & (F.col("g.patients") >= k)).alias("released")
    )
