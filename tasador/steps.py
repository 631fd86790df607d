"""Steps that learn from some rows and apply to any, and how chains of them are fitted, saved and loaded.

Steps are ordinary ``pyspark.ml`` estimators and transformers, written as dataclasses whose fields are their state.
"""

from __future__ import annotations

import json
import pkgutil
from collections.abc import Iterable
from dataclasses import dataclass, fields
from functools import partial
from importlib import import_module
from typing import Any, ClassVar, NamedTuple, TypeVar

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession

from tasador import preparation, storage
from tasador.operators.joins import Lookup
from tasador.publishing import resolve_path
from tasador.session import run_concurrently

MANIFEST = "steps.json"

AnyStep = TypeVar("AnyStep", bound=Transformer)


class UnreadableModel(OSError):
    """A saved model is absent, incomplete or damaged."""


@dataclass(eq=False)
class Fitter(Estimator):
    """Base of the steps that must be fitted before they can be applied."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass(eq=False)
class Step(Transformer):
    """Base of the steps that are ready to apply. Fields hold JSON values, tables or lookups."""

    kinds: ClassVar[dict[str, type[Step]]] = {}

    def __init_subclass__(cls) -> None:
        Step.kinds[cls.__name__] = cls

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def save_state(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write this step's tables under ``folder`` and return the rest of its state."""
        state: dict[str, Any] = {"values": {}, "tables": [], "lookups": {}}
        for name, value in (
            (field.name, getattr(self, field.name)) for field in fields(self)
        ):
            if isinstance(value, Lookup):
                value.table.write.parquet(f"{folder}/{name}")
                state["lookups"][name] = list(value.keys)
            elif isinstance(value, DataFrame):
                value.write.parquet(f"{folder}/{name}")
                state["tables"].append(name)
            else:
                state["values"][name] = value
        return state

    @classmethod
    def load_state(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> Step:
        tables = {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in (*state["tables"], *state["lookups"])
        }
        lookups = {
            name: Lookup.of(tables[name], keys)
            for name, keys in state["lookups"].items()
        }
        return cls(**state["values"], **(tables | lookups))


@dataclass(eq=False)
class NoOpStep(Step):
    """What fitting yields when the columns that it needs are absent."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows


class StageRows:
    """Marks the point in a chain where rows are written out, so that later fits do not repeat the work before it."""


Stage = Estimator | Transformer | StageRows | tuple[Estimator, ...]


class Fitted(NamedTuple):
    """A fitted chain, and the rows that it was fitted on after passing through it."""

    model: PipelineModel
    rows: DataFrame


def fit_steps(
    rows: DataFrame, stages: Iterable[Stage], learn_from: Column | None = None
) -> Fitted:
    """Fit and apply ``stages`` in order. Every step is applied to all rows but learns only from ``learn_from``.

    Estimators in a tuple do not depend on each other's output and are fitted at the same time.
    """
    fitted: list[Transformer] = []
    for stage in stages:
        if isinstance(stage, StageRows):
            rows = storage.staged(rows)
            continue
        if isinstance(stage, Transformer):
            ready = [stage]
        else:
            source = rows if learn_from is None else rows.filter(learn_from)
            estimators = stage if isinstance(stage, tuple) else (stage,)
            ready = run_concurrently(
                rows.sparkSession,
                [partial(estimator.fit, source) for estimator in estimators],
            )
        for step in ready:
            rows = step.transform(rows)
            fitted += step.stages if isinstance(step, PipelineModel) else [step]
    return Fitted(PipelineModel(fitted), rows)


def find_step(model: PipelineModel, kind: type[AnyStep]) -> AnyStep:
    """The first step of the given kind in a fitted chain."""
    for step in model.stages:
        if isinstance(step, kind):
            return step
    raise LookupError(f"The model has no {kind.__name__} step.")


def save_steps(spark: SparkSession, model: Transformer, folder: str) -> str:
    """Save a fitted step or chain to a new folder. The manifest is written last and marks the folder complete."""
    if storage.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"A model is already saved in {folder}.")

    def save(index: int, step: Transformer) -> dict[str, Any]:
        if isinstance(step, Step):
            return {
                "kind": type(step).__name__,
                **step.save_state(spark, f"{folder}/{index}"),
            }
        PipelineModel([step]).save(f"{folder}/{index}")
        return {"kind": PipelineModel.__name__}

    steps = model.stages if isinstance(model, PipelineModel) else [model]
    entries = run_concurrently(
        spark, [partial(save, index, step) for index, step in enumerate(steps)]
    )
    storage.write_text(spark, f"{folder}/{MANIFEST}", json.dumps(entries, indent=1))
    return folder


def _import_steps() -> None:
    """Make the library's own kinds of step known, whatever the caller happens to have imported."""
    for module in pkgutil.iter_modules(
        preparation.__path__, f"{preparation.__name__}."
    ):
        import_module(module.name)
    import_module("tasador.models.model_set")
    import_module("tasador.models.level_effects")


def load_steps(spark: SparkSession, folder: str) -> PipelineModel:
    """Load what :func:`save_steps` wrote. No training data is needed."""
    folder = resolve_path(spark, folder)
    if not storage.exists(spark, f"{folder}/{MANIFEST}"):
        raise UnreadableModel(
            f"No complete model is saved in {folder}: {MANIFEST} is absent."
        )
    _import_steps()

    def load(index: int, entry: dict[str, Any]) -> Transformer:
        if entry["kind"] == PipelineModel.__name__:
            return PipelineModel.load(f"{folder}/{index}").stages[0]
        return Step.kinds[entry["kind"]].load_state(spark, f"{folder}/{index}", entry)

    try:
        entries = json.loads(storage.read_text(spark, f"{folder}/{MANIFEST}"))
        return PipelineModel(
            [load(index, entry) for index, entry in enumerate(entries)]
        )
    except (AnalysisException, KeyError, TypeError, ValueError) as error:
        raise UnreadableModel(
            f"The model in {folder} is incomplete or damaged: {error}"
        ) from error
