"""Feature selection: drop sparse and constant features, and among collinear ones keep the most label-correlated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tasador.functions.literals import quoted
from tasador.market import DATASET, FEATURES, LISTING_KEY, LABEL
from tasador.operators.frames import create_local_df, existing_columns, require_columns
from tasador.preparation.cleaning import filter_labelled
from tasador.profiling.correlations import COLLINEAR, relate
from tasador.steps import Fitter, Step

KEPT = "kept"
SPARSE = "sparse"
CONSTANT = "constant"
REDUNDANT = "collinear"


class FeatureDecision(NamedTuple):
    """A feature's selection outcome. Collinear features record the feature kept instead and their correlation."""

    feature: str
    missing_count: int
    label_r: float | None
    place: int | None
    status: str
    collinear_with: str | None = None
    pair_r: float | None = None


@dataclass(eq=False)
class FeatureSelection(Step):
    """Select the key, dataset and label columns, where present, and the kept features."""

    verdicts: Sequence[FeatureDecision]
    label: str = LABEL

    @property
    def kept(self) -> list[str]:
        return [
            decision.feature
            for decision in map(FeatureDecision._make, self.verdicts)
            if decision.status == KEPT
        ]

    def as_table(self, spark: SparkSession) -> DataFrame:
        schema = """feature string, missing_count bigint, label_r double, place int, status string,
                    collinear_with string, pair_r double"""
        return create_local_df(spark, self.verdicts, schema)

    def _transform(self, df: DataFrame) -> DataFrame:
        return require_columns(df, self.kept).select(
            *map(
                quoted,
                [*existing_columns(df, (LISTING_KEY, DATASET, self.label)), *self.kept],
            )
        )


@dataclass(eq=False)
class FeatureSelector(Fitter):
    """Select features using a single scan of the labelled rows.

    A feature is sparse if its missing fraction exceeds ``max_missing``, and constant if it has fewer than two distinct
    values. The rest are ranked by descending absolute correlation with the label, with ties broken by column order.
    Each is kept unless its absolute correlation with an already kept feature exceeds ``max_correlation``.
    """

    features: Sequence[str] = FEATURES
    label: str = LABEL
    max_missing: float = 0.5
    max_correlation: float = COLLINEAR

    def _judged(
        self,
        candidates: Sequence[FeatureDecision],
        correlations: Mapping[frozenset[str], float | None],
    ) -> list[FeatureDecision]:
        # Round so that floating-point summation order does not break ties between duplicate features.
        ranked = sorted(
            candidates,
            key=lambda candidate: (
                candidate.label_r is None,
                -round(abs(candidate.label_r or 0), 9),
            ),
        )
        decisions = []
        for rank, candidate in enumerate(ranked, 1):
            kept_features = (
                decision.feature for decision in decisions if decision.status == KEPT
            )
            pairs = (
                (name, correlations[frozenset((name, candidate.feature))])
                for name in kept_features
            )
            collinear_with, pair_r = next(
                (pair for pair in pairs if abs(pair[1] or 0) > self.max_correlation),
                (None, None),
            )
            status = KEPT if collinear_with is None else REDUNDANT
            decisions.append(
                candidate._replace(
                    place=rank,
                    status=status,
                    collinear_with=collinear_with,
                    pair_r=pair_r,
                )
            )
        return decisions

    def _fit(self, df: DataFrame) -> FeatureSelection:
        features = [
            name
            for name in require_columns(df, self.features).columns
            if name in self.features
        ]
        pairs_df = relate(
            filter_labelled(df, self.label),
            list(combinations_with_replacement([*features, self.label], 2)),
        )
        # Pairing a column with itself gives its non-missing count, and a null correlation if it is constant.
        pair_stats = {
            frozenset((pair.col_a, pair.col_b)): pair for pair in pairs_df.collect()
        }
        row_count = pair_stats[frozenset([self.label])].n

        def screen_feature(name: str) -> FeatureDecision:
            stats = pair_stats[frozenset([name])]
            status = (
                SPARSE
                if row_count - stats.n > self.max_missing * row_count
                else CONSTANT if stats.r is None else KEPT
            )
            return FeatureDecision(
                name,
                row_count - stats.n,
                pair_stats[frozenset((name, self.label))].r,
                None,
                status,
            )

        decisions = {name: screen_feature(name) for name in features}
        candidates = [
            decision for decision in decisions.values() if decision.status == KEPT
        ]
        decisions |= {
            decision.feature: decision
            for decision in self._judged(
                candidates, {key: pair.r for key, pair in pair_stats.items()}
            )
        }
        return FeatureSelection(list(decisions.values()), self.label)
