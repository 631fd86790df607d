"""Helpers for safely embedding identifiers and literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def mapped(key_col: Column, mapping: Mapping[str, float]) -> Column:
    """Map a string column to doubles using ``mapping``, returning null for unmapped keys."""
    if not mapping:
        return F.lit(None).cast("double")
    map_col = F.map_from_arrays(
        F.lit(list(mapping)), F.lit([float(value) for value in mapping.values()])
    )
    return F.try_element_at(map_col, key_col)


def grade_by_thresholds(
    name: str, comparison: str, bands: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the grade of the first threshold met under ``comparison``, or ``default``. Nulls are preserved."""
    cases = " ".join(
        f"WHEN {quoted(name)} {comparison} {number(threshold)} THEN '{grade}'"
        for threshold, grade in bands
    )
    return F.expr(f"CASE {cases} WHEN {quoted(name)} IS NOT NULL THEN '{default}' END")
