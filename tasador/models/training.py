"""Types shared by all learners.

A learner fits many models in one call, one per hyperparameter setting and held-out fold, so that the fits of a grid
search can share computation and run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.functions.splits import assign_fold
from tasador.market import FEATURES, LISTING_KEY, LABEL, SEED
from tasador.models.model_set import ModelSet
from tasador.operators.frames import fingerprint

Hyperparameters = Mapping[str, Any]
NO_FOLD = -1


@dataclass(frozen=True)
class TrainingSet:
    """Keyed training rows whose features and label are all finite.

    Boosted trees are trained on ``partitions`` partitions, by default one per 100,000 rows. MLlib's sampling depends
    on that number and on the seed, but never on the cluster size. If ``record`` is set, completed fits are cached in
    that folder and reused by later runs on the same rows.
    """

    rows: DataFrame
    features: Sequence[str] = FEATURES
    label: str = LABEL
    seed: int = SEED
    partitions: int | None = None
    record: str | None = None
    _derived: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _deriving: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def derived(self, factory: Callable[..., Any], *args: Hashable) -> Any:
        """Return ``factory(self, *args)``, memoized across all learners that train on these rows concurrently."""
        with self._deriving:
            if (factory, args) not in self._derived:
                self._derived[factory, args] = factory(self, *args)
            return self._derived[factory, args]

    @cached_property
    def fingerprint(self) -> str:
        return fingerprint(self.with_folds(1))

    def with_folds(self, num_folds: int) -> DataFrame:
        """Select the key, the features cast to double and ``label``, and add a ``fold`` column."""
        feature_exprs = (
            f"double({quoted(name)}) AS {quoted(name)}" for name in self.features
        )
        df = self.rows.selectExpr(
            LISTING_KEY, *feature_exprs, f"double({quoted(self.label)}) AS label"
        )
        return df.withColumn(
            "fold", assign_fold(num_folds, self.seed) if num_folds > 1 else F.lit(0)
        )


class FitSpec(NamedTuple):
    """A model to fit, either on all rows or on those outside the ``held_out`` fold."""

    name: str
    setting: Hyperparameters = {}
    held_out: int = NO_FOLD


Learner = Callable[[TrainingSet, Sequence[FitSpec], int], ModelSet]


class InsufficientRowsError(ValueError):
    """Raised when there are too few rows to fit a model."""
