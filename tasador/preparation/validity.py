"""Validation rules for filtering out implausible listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import number, quoted
from tasador.market import AREA, PRICE, STRATUM
from tasador.operators.frames import require_columns
from tasador.steps import Step


class ValidationRule(NamedTuple):
    """Require a column to be finite and, optionally, strictly ``above`` a value or ``between`` inclusive bounds."""

    column: str
    above: float | None = None
    between: Sequence[float] | None = None

    @property
    def sql(self) -> str:
        value = quoted(self.column)
        if self.between:
            return f"{value} >= {number(self.between[0])} AND {value} <= {number(self.between[1])}"
        lower_bound = float("-inf") if self.above is None else self.above
        return f"{value} > {number(lower_bound)} AND {value} < double('inf')"


# Bounding boxes for Bogotá in degrees: the wider region, and the built-up area only.
CITY_REGION = (
    ValidationRule("latitud", between=(4.4, 4.9)),
    ValidationRule("longitud", between=(-74.3, -74.0)),
)
CITY_CORE = (
    ValidationRule("latitud", between=(4.55, 4.85)),
    ValidationRule("longitud", between=(-74.2, -74.0)),
)

HAS_PRICE = ValidationRule(PRICE, above=0)
HAS_AREA = ValidationRule(AREA, above=0)
HAS_STRATUM = ValidationRule(STRATUM, between=(1, 6))

PRICE_AND_AREA_RULES = (HAS_PRICE, HAS_AREA)
LOOSE_RULES = (*PRICE_AND_AREA_RULES, *CITY_REGION)
STRICT_RULES = (*PRICE_AND_AREA_RULES, HAS_STRATUM, *CITY_CORE)
STRICT_ANY_PRICE_RULES = (ValidationRule(PRICE), HAS_AREA, HAS_STRATUM, *CITY_CORE)


def _all_rules_sql(rules: Sequence[ValidationRule]) -> str:
    return " AND ".join(rule.sql for rule in rules) or "true"


def passes_rules(rules: Sequence[ValidationRule]) -> Column:
    """Build a predicate for rows that pass all rules. A missing value fails its rule."""
    return F.expr(_all_rules_sql(rules))


def first_failed_rule(rules: Sequence[ValidationRule]) -> Column:
    """Return the column name of the first rule each row fails, or null if it passes them all."""
    return F.coalesce(
        *(F.when(F.expr(f"({rule.sql}) IS NOT TRUE"), rule.column) for rule in rules)
    )


@dataclass(eq=False)
class KeepValid(Step):
    """Keep rows that pass all rules. A rule on an absent column raises an error unless ``skip_absent`` is set."""

    rules: Sequence[ValidationRule]
    skip_absent: bool = False

    def without(self, column: str) -> KeepValid:
        """Return a copy of this filter without the rules on ``column``."""
        return KeepValid(
            [rule for rule in self.rules if ValidationRule(*rule).column != column],
            self.skip_absent,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        rules = [ValidationRule(*rule) for rule in self.rules]
        if self.skip_absent:
            rules = [rule for rule in rules if rule.column in df.columns]
        return require_columns(df, [rule.column for rule in rules]).filter(
            passes_rules(rules)
        )


def validation_funnel(
    df: DataFrame, presets: Mapping[str, Sequence[ValidationRule]]
) -> DataFrame:
    """Count the rows remaining after each successive rule of each preset, in a single scan. Step 0 counts all rows."""

    def build_step_metrics(
        preset: str, rules: Sequence[ValidationRule], index: int
    ) -> Column:
        count_after, count_before = (
            f"count_if({_all_rules_sql(rules[:end])})"
            for end in (index, max(index - 1, 0))
        )
        return F.struct(
            F.lit(preset).alias("preset"),
            F.lit(index).alias("step"),
            F.lit(rules[index - 1].column if index else "all").alias("rule"),
            F.expr(f"{count_after} AS rows_left"),
            F.expr(f"{count_before} - {count_after} AS rows_removed"),
            F.expr(f"try_divide(100D * {count_after}, count(*)) AS retention_pct"),
        )

    steps = [
        build_step_metrics(preset, rules, index)
        for preset, rules in presets.items()
        for index in range(len(rules) + 1)
    ]
    return df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
