"""Standard normal quantile function (inverse CDF), using Wichura's algorithm AS 241 (Applied Statistics 37, 1988)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import number, quoted

# (numerator, denominator) coefficients from the paper for each region, constant term first.
_CENTRAL_COEFFICIENTS = (
    (3.387132872796366608, 1.0),
    (133.14166789178437745, 42.313330701600911252),
    (1971.5909503065514427, 687.1870074920579083),
    (13731.693765509461125, 5394.1960214247511077),
    (45921.953931549871457, 21213.794301586595867),
    (67265.770927008700853, 39307.89580009271061),
    (33430.575583588128105, 28729.085735721942674),
    (2509.0809287301226727, 5226.495278852854561),
)
_TAIL_COEFFICIENTS = (
    (1.42343711074968357734, 1.0),
    (4.6303378461565452959, 2.05319162663775882187),
    (5.7694972214606914055, 1.6763848301838038494),
    (3.64784832476320460504, 0.68976733498510000455),
    (1.27045825245236838258, 0.14810397642748007459),
    (0.24178072517745061177, 0.0151986665636164571966),
    (0.0227238449892691845833, 5.475938084995344946e-4),
    (7.7454501427834140764e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_COEFFICIENTS = (
    (6.6579046435011037772, 1.0),
    (5.4637849111641143699, 0.59983220655588793769),
    (1.7848265399172913358, 0.13692988092273580531),
    (0.29656057182850489123, 0.0148753612908506148525),
    (0.026532189526576123093, 7.868691311456132591e-4),
    (0.0012426609473880784386, 1.8463183175100546818e-5),
    (2.71155556874348757815e-5, 1.4215117583164458887e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    return reduce(
        lambda acc, coef: f"({acc} * {x} + {coef})", map(number, reversed(coefficients))
    )


def _rational_function_sql(
    coefficient_pairs: Sequence[tuple[float, float]], x: str
) -> str:
    numerator, denominator = zip(*coefficient_pairs)
    return f"{_polynomial_sql(numerator, x)} / {_polynomial_sql(denominator, x)}"


def add_normal_quantile(
    df: DataFrame, probability_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the standard normal quantile of ``probability_col``."""
    p = quoted(probability_col)
    quantile_sql = f"""
        CASE WHEN abs(_offset) <= 0.425D THEN _offset * {_rational_function_sql(_CENTRAL_COEFFICIENTS, "(0.180625D - _offset * _offset)")}
             WHEN _depth <= 5 THEN signum(_offset) * {_rational_function_sql(_TAIL_COEFFICIENTS, "(_depth - 1.6D)")}
             ELSE signum(_offset) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, "(_depth - 5)")} END"""
    return (
        df.withColumns(
            {
                "_offset": F.expr(f"{p} - 0.5D"),
                "_depth": F.expr(f"sqrt(-ln(least({p}, 1 - {p})))"),
            }
        )
        .withColumn(output_col, F.expr(quantile_sql))
        .drop("_offset", "_depth")
    )
