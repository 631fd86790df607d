"""Exact percentiles in two passes, without sorting a column or holding its values in one task.

The first pass builds a quantile sketch and brackets each requested percentile with a margin wider than the sketch's
guaranteed rank error. The second snaps every value outside the brackets to a bracket edge. This preserves all ranks
inside the brackets but leaves under 1% of the values per percentile distinct; counting those gives the exact answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tasador.functions.literals import number, quoted
from tasador.operators.frames import repartition_small_scan, unpivot_numeric
from tasador.operators.joins import Lookup
from tasador.operators.ordering import rank_within_groups

RANK_ERROR = 0.001
BRACKET_MARGIN = 3 * RANK_ERROR
# Maximum fraction of a column's values that can lie strictly inside one bracket.
BRACKET_FRACTION = 2 * (BRACKET_MARGIN + RANK_ERROR)
# Below this many values, the margin spans too few ranks to be safe and snapping is unnecessary.
MIN_ROWS_TO_BRACKET = 2_000
# Above this many candidate values, rank with a range shuffle instead of on the driver or in one task.
MAX_CANDIDATES = 500_000
# Partitions are coalesced so that at most this many partial sketches are merged per group.
MAX_SKETCHES = 20_000
# With this many columns, sketching costs more than first repartitioning a small input across all cores.
WIDE_TABLE_COLUMNS = 6


def _position(percent: float, n: int) -> tuple[int, float]:
    """Return the 0-based rank at or below a percentile, and the interpolation fraction towards the next rank."""
    rank, remainder = divmod(Fraction(str(percent)) * (n - 1), 100)
    return int(rank), float(remainder / 100)


def _adjacent_ranks(percent: float, n: int) -> list[int]:
    rank = _position(percent, n)[0]
    return [rank, min(rank + 1, n - 1)]


@dataclass
class Distribution:
    """A column's count of finite values, and its values at the ranks adjacent to the requested percentiles."""

    n: int = 0
    by_rank: dict[int, float] = field(default_factory=dict)
    figures: dict[str, float] = field(default_factory=dict)

    def percentile(self, percent: float) -> float | None:
        """Return the linearly interpolated percentile, or ``None`` if there are no values."""
        if not self.n:
            return None
        rank, fraction = _position(percent, self.n)
        low = self.by_rank[rank]
        return low + (self.by_rank[rank + 1] - low) * fraction if fraction else low


def _sketch_brackets(
    values: DataFrame, keys: Sequence[str], percents: Sequence[float], *figures: Column
) -> DataFrame:
    """Compute each group's ``n`` and ``_edges``: the low and high edge of each bracket, in percentile order."""
    quantiles = [
        min(max(percent / 100 + margin, 0.0), 1.0)
        for percent in sorted(percents)
        for margin in (-BRACKET_MARGIN, BRACKET_MARGIN)
    ]
    edges_sql = f"percentile_approx(value, array({', '.join(map(number, quantiles))}), {int(1 / RANK_ERROR)}) AS _edges"
    return (
        values.coalesce(MAX_SKETCHES)
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n"), F.expr(edges_sql), *figures)
    )


def _snap_to_edges_sql(value_sql: str, edges: Sequence[str]) -> str:
    brackets = zip(edges[::2], edges[1::2])
    cases = " ".join(
        f"WHEN {value_sql} <= {high} THEN greatest({value_sql}, {low})"
        for low, high in brackets
    )
    return f"CASE WHEN abs({value_sql}) < double('inf') THEN CASE {cases} ELSE {edges[-1]} END END"


def _count_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "value").agg(F.expr("count(*) AS copies"))


def _filter_near_percentiles(counts: DataFrame, percents: Sequence[float]) -> DataFrame:
    """Filter value counts to the few rows near the percentiles, using a distributed running sum."""
    conditions = (
        f"{number(percent / 100)} * group_sum BETWEEN running_sum - copies - 3 AND running_sum + 3"
        for percent in percents
    )
    return rank_within_groups(counts, ["col_name"], ["value"], summed="copies").where(
        " OR ".join(conditions)
    )


def _resolve_exact_ranks(
    rows: DataFrame, sketches: Sequence[Row], percents: Sequence[float]
) -> dict[str, dict[int, float]]:
    """Run the second pass: find each sketched column's exact values at the ranks adjacent to the percentiles."""

    def candidate_sql(sketch: Row) -> str:
        value_sql = f"double({quoted(sketch.col_name)})"
        if sketch.n >= MIN_ROWS_TO_BRACKET:
            value_sql = _snap_to_edges_sql(
                value_sql, [number(edge) for edge in sketch["_edges"]]
            )
        return f"{value_sql} AS {quoted(sketch.col_name)}"

    sizes = {sketch.col_name: sketch.n for sketch in sketches}
    counts = _count_values(
        unpivot_numeric(rows.selectExpr(*map(candidate_sql, sketches)), list(sizes)),
        ["col_name"],
    )
    if sum(sizes.values()) * len(percents) * BRACKET_FRACTION <= MAX_CANDIDATES:
        counts_pdf = counts.toArrow().to_pandas().sort_values("value")
        counts_pdf["running_sum"] = counts_pdf.groupby("col_name")["copies"].cumsum()
    else:
        counts_pdf = (
            _filter_near_percentiles(counts, percents)
            .toArrow()
            .to_pandas()
            .sort_values("value")
        )

    resolved = {}
    for name, column_counts in counts_pdf.groupby("col_name"):
        ranks = [
            rank
            for percent in percents
            for rank in _adjacent_ranks(percent, sizes[name])
        ]
        values = column_counts["value"].to_numpy()[
            np.searchsorted(column_counts["running_sum"], ranks, side="right")
        ]
        resolved[name] = dict(zip(ranks, values.tolist()))
    return resolved


def distributions(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float],
    figures: Sequence[Column] = (),
) -> dict[str, Distribution]:
    """Compute percentiles (0 to 100) over the finite values of several columns at once.

    ``figures`` are additional aggregates of ``value`` to compute in the first pass. Columns with so many ties that
    every bracket contains a single value skip the second pass.
    """
    result = {name: Distribution() for name in columns}
    unresolved = []
    sketch_input = (
        repartition_small_scan(rows) if len(columns) >= WIDE_TABLE_COLUMNS else rows
    )
    for sketch in _sketch_brackets(
        unpivot_numeric(sketch_input, columns), ["col_name"], percents, *figures
    ).collect():
        distribution = result[sketch.col_name]
        distribution.n = sketch.n
        distribution.figures = {
            k: v
            for k, v in sketch.asDict().items()
            if k not in ("col_name", "n", "_edges")
        }
        lows = sketch["_edges"][::2]
        highs = sketch["_edges"][1::2]
        if sketch.n >= MIN_ROWS_TO_BRACKET and lows == highs:
            for percent, value in zip(sorted(percents), lows):
                distribution.by_rank.update(
                    dict.fromkeys(_adjacent_ranks(percent, sketch.n), value)
                )
        else:
            unresolved.append(sketch)
    if unresolved:
        for name, by_rank in _resolve_exact_ranks(rows, unresolved, percents).items():
            result[name].by_rank = by_rank
    return result


def exact_percentiles(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return exact, linearly interpolated percentiles of each column's finite values."""
    by_column = distributions(rows, columns, percents)
    return {
        name: [by_column[name].percentile(percent) for percent in percents]
        for name in columns
    }


def _interpolate_percentile(percent: float) -> Column:
    """Build a percentile aggregate over a group's value counts, computing the rank in exact integer arithmetic."""
    quantile = Fraction(str(percent)) / 100
    scaled_rank = f"(group_sum - 1) * {quantile.numerator}"
    low = f"min(value) FILTER (WHERE running_sum > {scaled_rank} div {quantile.denominator})"
    high = f"min(value) FILTER (WHERE running_sum > {scaled_rank} div {quantile.denominator} + 1)"
    fraction = (
        f"max(mod({scaled_rank}, {quantile.denominator})) / {quantile.denominator}"
    )
    return F.expr(f"{low} + coalesce(({high} - {low}) * ({fraction}), 0)")


def grouped_percentiles(
    values: DataFrame, keys: Sequence[str], **named_percents: float
) -> DataFrame:
    """Return one row per group with the count ``n`` and exact percentiles of the finite values in ``value``.

    Each keyword names an output column and gives its percentile. Supports any number of groups, of any size.
    """
    values = values.select(*keys, "value").where("abs(value) < double('inf')")
    sketches = Lookup.of(
        _sketch_brackets(values, keys, list(named_percents.values())), keys
    )
    snapped_sql = _snap_to_edges_sql(
        "value", [f"_edges[{index}]" for index in range(2 * len(named_percents))]
    )
    candidates = sketches.attach(values).withColumn(
        "value", F.expr(f"if(n < {MIN_ROWS_TO_BRACKET}, value, {snapped_sql})")
    )
    counts = _count_values(candidates, keys)

    if sketches.table.where(
        F.col("n") * (len(named_percents) * BRACKET_FRACTION) > MAX_CANDIDATES
    ).isEmpty():
        group_window = Window.partitionBy(*keys)
        counts = counts.withColumns(
            {
                "running_sum": F.sum("copies").over(group_window.orderBy("value")),
                "group_sum": F.sum("copies").over(group_window),
            }
        )
    else:
        counts = rank_within_groups(counts, keys, ["value"], summed="copies")
    percentile_aggs = [
        _interpolate_percentile(percent).alias(name)
        for name, percent in named_percents.items()
    ]
    return counts.groupBy(*keys).agg(F.sum("copies").alias("n"), *percentile_aggs)
