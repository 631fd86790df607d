"""A common representation and storage format for fitted price models of all families.

A model's score is its intercept, plus weight times value for each feature, plus one node value per tree. Trees are
stored as a table of nodes: the root is node 1, and a row moves from node n to 2n if its feature value is at most the
threshold and to 2n + 1 otherwise, stopping when that child does not exist.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasador.functions.literals import quoted
from tasador.functions.numbers import finite_or_null, log_to_price
from tasador.market import FEATURES
from tasador.models import forest_scoring
from tasador.models.forest_scoring import ForestSlice
from tasador.models.tree_arrays import MODEL_INDEX
from tasador.models.tree_scoring import TREE_SUM, TreeScorer
from tasador.operators.frames import create_local_df, require_columns, union_all
from tasador.session import run_concurrently
from tasador.sources import schemas
from tasador.sources.tables import TableCatalog
from tasador.steps import Step, UnreadableModel

log = logging.getLogger(__name__)

LINEAR = "linear"
FOREST = "forest"
BOOSTED = "boosted"
MODEL_TABLE_SCHEMAS = {
    "saved_models": schemas.SAVED_MODELS,
    "model_terms": schemas.MODEL_TERMS,
    "model_nodes": schemas.MODEL_NODES,
}


class PriceModel(NamedTuple):
    """A model's parameters, excluding its trees. ``fills`` impute missing feature values and default to 0."""

    name: str
    family: str
    intercept: float
    weights: Mapping[str, float] = {}
    fills: Mapping[str, float] = {}
    log_target: bool = True
    deployed: bool = False


def _collect_bounded(table: DataFrame, max_terms: int) -> list[Row]:
    rows = table.limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(
            f"There are over {max_terms} models or terms; raise max_terms to load them."
        )
    return rows


@dataclass(eq=False)
class ModelSet(Step):
    """Models that share a feature list. As a step, it outputs one row per input row and model; see :meth:`score`.

    Trees are stored in the ``nodes`` table, which may be of any size. Freshly trained forests are also available in
    ``packed`` form, which allows large ones to be scored without reading that table.
    """

    features: Sequence[str]
    models: Sequence[PriceModel]
    nodes: DataFrame | None = None
    packed: Mapping[str, ForestSlice] = field(default_factory=dict, repr=False)

    @classmethod
    def read(
        cls,
        tables: TableCatalog,
        features: Sequence[str] = FEATURES,
        max_terms: int = 1_000_000,
    ) -> ModelSet:
        """Load the ``saved_models``, ``model_terms`` and ``model_nodes`` tables from a catalog."""

        def read_validated(name: str) -> DataFrame:
            return require_columns(
                tables.read(name), StructType.fromDDL(MODEL_TABLE_SCHEMAS[name]).names
            )

        try:
            saved_models, terms, nodes = run_concurrently(
                tables.spark,
                [partial(read_validated, name) for name in MODEL_TABLE_SCHEMAS],
            )
            saved_models, terms = run_concurrently(
                tables.spark,
                [
                    partial(_collect_bounded, df, max_terms)
                    for df in (saved_models, terms)
                ],
            )
        except (PySparkException, Py4JJavaError, ValueError) as error:
            raise UnreadableModel(
                f"Cannot read the models in {tables.folder}: {error}"
            ) from error

        models = {
            m.model: PriceModel(
                m.model, m.family, m.intercept, {}, {}, m.log_target, m.deployed
            )
            for m in saved_models
        }
        for term in terms:
            if model := models.get(term.model):
                model.weights[term.feature], model.fills[term.feature] = (
                    term.weight,
                    term.fill_value,
                )
        return cls(features, [models[name] for name in sorted(models)], nodes)

    @classmethod
    def untrained(cls, name: str, features: Sequence[str]) -> ModelSet:
        """Return a placeholder for a model with no training rows. All of its predictions are null."""
        log.warning("There are no rows to fit %s on, so it estimates nothing.", name)
        return cls(features, [PriceModel(name, LINEAR, math.nan, deployed=True)])

    @classmethod
    def merged(cls, model_sets: Sequence[ModelSet]) -> ModelSet:
        node_dfs = [
            model_set.nodes for model_set in model_sets if model_set.nodes is not None
        ]
        models = [model for model_set in model_sets for model in model_set.models]
        packed = {
            name: forest
            for model_set in model_sets
            for name, forest in model_set.packed.items()
        }
        return cls(
            model_sets[0].features,
            models,
            union_all(node_dfs) if node_dfs else None,
            packed,
        )

    def as_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the three tables that :meth:`read` loads, keyed by name."""
        now = datetime.now(UTC).replace(tzinfo=None)
        model_rows = [
            (m.name, m.family, m.deployed, m.log_target, m.intercept, now)
            for m in self.models
        ]
        term_rows = [
            (
                model.name,
                feature,
                model.fills.get(feature, 0.0),
                model.weights.get(feature, 0.0),
            )
            for model in self.models
            for feature in dict.fromkeys([*self.features, *model.weights])
        ]
        return {
            "saved_models": create_local_df(spark, model_rows, schemas.SAVED_MODELS),
            "model_terms": create_local_df(spark, term_rows, schemas.MODEL_TERMS),
            "model_nodes": (
                create_local_df(spark, [], schemas.MODEL_NODES)
                if self.nodes is None
                else self.nodes
            ),
        }

    def save_state(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        table_path = TableCatalog(spark, folder).path
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, table_path(name))
                for name, df in self.as_tables(spark).items()
            ],
        )
        return {"features": list(self.features)}

    @classmethod
    def load_state(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> ModelSet:
        return cls.read(TableCatalog(spark, folder), state["features"])

    @property
    def names(self) -> list[str]:
        return [model.name for model in self.models]

    def with_models(self, models: Iterable[PriceModel]) -> ModelSet:
        return ModelSet(self.features, list(models), self.nodes, self.packed)

    def only(self, names: Collection[str]) -> ModelSet:
        nodes = (
            None
            if self.nodes is None
            else self.nodes.filter(F.col("model").isin(list(names)))
        )
        packed = {name: forest for name, forest in self.packed.items() if name in names}
        return ModelSet(
            self.features,
            [model for model in self.models if model.name in names],
            nodes,
            packed,
        )

    def deployed(self) -> ModelSet:
        return self.only([model.name for model in self.models if model.deployed])

    def _catalogue(self, spark: SparkSession) -> DataFrame:
        """Build a lookup table with one row per model. Terms not in ``features`` are constant (they always take their fill value), so they are added to the intercept."""
        records = []
        for index, model in enumerate(self.models):
            fills = {
                **dict.fromkeys([*self.features, *model.weights], 0.0),
                **model.fills,
            }
            offset = sum(
                weight * fills[name]
                for name, weight in model.weights.items()
                if name not in self.features
            )
            feature_arrays = [
                [mapping.get(name, 0.0) for name in self.features]
                for mapping in (model.weights, fills)
            ]
            records.append(
                (
                    model.name,
                    index,
                    model.log_target,
                    model.intercept + offset,
                    *feature_arrays,
                )
            )
        schema = f"""model string, {MODEL_INDEX} int, _log_target boolean, _intercept double,
                     _weights array<double>, _fills array<double>"""
        return F.broadcast(create_local_df(spark, records, schema))

    @cached_property
    def _large_forests(self) -> dict[int, ForestSlice]:
        """The forests that are scored in packed form, keyed by model index."""
        forests = {
            index: self.packed[name]
            for index, name in enumerate(self.names)
            if name in self.packed
        }
        forests = {
            index: forest
            for index, forest in forests.items()
            if set(forest.source.cuts) <= set(self.features)
        }
        return (
            forests
            if sum(forest.most_nodes for forest in forests.values())
            > forest_scoring.LARGE_NODES
            else {}
        )

    @cached_property
    def _trees(self) -> TreeScorer:
        spark = self.nodes.sparkSession
        packed_names = [self.names[index] for index in self._large_forests]
        records = [
            (m.name, name, m.fills[name])
            for m in self.models
            for name in m.fills
            if name not in self.features
        ]
        fills_df = create_local_df(
            spark, records, "model string, feature string, fill double"
        )
        position = F.array_position(F.lit(list(self.features)), F.col("feature"))
        # A split on an unlisted feature sends every row the same way, so it tests the scorer's constant column 0.
        constant_threshold = (
            "if(coalesce(fill, 0) <= threshold AND NOT isnan(threshold), 1D, -1D)"
        )
        # Join on the name's hash, since tasks that look up the same string key in a broadcast table block each other.
        model_index_df = self._catalogue(spark).selectExpr(
            "model AS _name", MODEL_INDEX
        )
        join_condition = "xxhash64(string(model)) = xxhash64(_name) AND string(model) BETWEEN _name AND _name"
        indexed_nodes_df = (
            (
                self.nodes.filter(~F.col("model").isin(packed_names))
                if packed_names
                else self.nodes
            )
            .join(model_index_df, F.expr(join_condition))
            .join(F.broadcast(fills_df), ["model", "feature"], "left")
            .withColumn("position", position)
            .selectExpr(
                MODEL_INDEX,
                "bigint(tree) AS tree",
                "bigint(node) AS node",
                "node_value",
                "int(coalesce(position, 0)) AS position",
                f"if(position > 0, threshold, {constant_threshold}) AS threshold",
            )
        )
        return TreeScorer(indexed_nodes_df)

    def score(self, input_df: DataFrame) -> DataFrame:
        """Score each row with the model named in its ``model`` column.

        Adds ``prediction`` on the model's target scale and ``predicted_price`` in pesos, both null unless the score is
        finite. The feature columns are returned with missing values imputed, as they were used for scoring.
        """
        missing_cols = {
            name: F.lit(None) for name in self.features if name not in input_df.columns
        }
        imputed_cols = {
            name: F.coalesce(finite_or_null(name), F.expr(f"_fills[{i}]"))
            for i, name in enumerate(self.features)
        }
        df = (
            input_df.withColumns(missing_cols)
            .join(self._catalogue(input_df.sparkSession), "model")
            .withColumns(imputed_cols)
        )
        terms = [
            "_intercept",
            *(
                f"_weights[{i}] * {quoted(name)}"
                for i, name in enumerate(self.features)
            ),
        ]
        # Drop the model parameters early, since scoring large trees materializes and shuffles these rows.
        df = df.withColumn("_linear", F.expr(" + ".join(terms))).drop(
            "_intercept", "_weights", "_fills"
        )
        score_cols = ["_linear", TREE_SUM]
        if self._large_forests:
            df = forest_scoring.add_forest_means(df, self._large_forests)
            score_cols = [*score_cols, forest_scoring.FOREST_MEAN]
        if self.nodes is None or len(self._large_forests) == len(self.models):
            df = df.withColumn(TREE_SUM, F.lit(0.0))
        else:
            df = self._trees.add_sums(df, self.features)
        price_in_pesos = F.when(
            F.col("_log_target"), log_to_price("prediction")
        ).otherwise(F.col("prediction"))
        return (
            # Exploding a one-element array stops the optimizer from inlining the whole sum into downstream filters.
            df.withColumn(
                "prediction", F.expr(f"explode(array({' + '.join(score_cols)}))")
            )
            .withColumn("prediction", finite_or_null("prediction"))
            .withColumn("predicted_price", price_in_pesos)
            .drop(MODEL_INDEX, "_log_target", *score_cols)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.score(
            df.withColumn("model", F.explode(F.lit(self.names).cast("array<string>")))
        )
