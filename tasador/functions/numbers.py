"""Expressions for cleaning, parsing and scaling numeric columns. Missing values are always returned as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasador.functions.literals import number, quoted

DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]{1,308}+(?:\.[0-9]*+)?|\.[0-9]++) *\z"
INTEGER_PATTERN = r"\A *([+-]?[0-9]++) *\z"

# Log prices are clipped to this absolute value so that prices and their squares do not overflow.
MAX_LOG_PRICE = 100.0


def _finite_sql(value_sql: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"CASE WHEN abs({value_sql}) < double('inf') THEN {value_sql} END"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(_finite_sql(f"double({quoted(name)})"))


def is_finite(*names: str) -> Column:
    """Check that all the columns are finite, in a form that supports Parquet predicate pushdown."""
    predicates = (
        f"{quoted(name)} > double('-inf') AND {quoted(name)} < double('inf')"
        for name in names
    )
    return F.expr(" AND ".join(predicates))


def _parse_decimal_expr(text_sql: str) -> Column:
    # Cast only matching strings, since each failed cast throws an exception, which is slow.
    # The pattern also guarantees a finite result.
    return F.expr(
        f"if({text_sql} RLIKE r'{DECIMAL_PATTERN}', double({text_sql}), NULL)"
    )


def parse_decimal(name: str, decimal_comma: bool = True) -> Column:
    """Parse a string column as a plain decimal, ignoring surrounding spaces. Invalid values become null."""
    return _parse_decimal_expr(
        f"replace({quoted(name)}, ',', '.')" if decimal_comma else quoted(name)
    )


def salvage_decimal(name: str) -> Column:
    """Parse a decimal after stripping units and other non-numeric characters, e.g. ``12,5 m`` becomes 12.5."""
    return _parse_decimal_expr(
        f"regexp_replace(replace({quoted(name)}, ',', '.'), '[^0-9.-]+', '')"
    )


def parse_integer(name: str) -> Column:
    """Parse a string column as a 64-bit integer, ignoring surrounding spaces. Invalid values become null."""
    return F.regexp_extract(quoted(name), INTEGER_PATTERN, 1).try_cast("bigint")


def clamp(name: str, low: float | None, high: float | None) -> Column:
    """Clamp the column to ``[low, high]``. A bound of ``None`` is ignored, and nulls are preserved."""
    value = quoted(name)
    low_sql = number(low)
    high_sql = number(high)
    return F.expr(
        f"CASE WHEN {value} < {low_sql} THEN {low_sql} WHEN {value} > {high_sql} THEN {high_sql} ELSE {value} END"
    )


def standardise_column(name: str, centre: float | None, scale: float) -> Column:
    """Compute ``(column - centre) / scale``. Non-finite inputs become null."""
    value = _finite_sql(f"double({quoted(name)})")
    return F.expr(f"({value} - {number(centre)}) / {number(scale)}")


def log_to_price(name: str) -> Column:
    """Convert a column of ln(1 + price) back to pesos. Non-finite inputs become null."""
    value, limit = quoted(name), number(MAX_LOG_PRICE)
    clipped = f"greatest(least({value}, {limit}), -{limit})"
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN exp({clipped}) - 1 END")
