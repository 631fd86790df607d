"""Fit a single random forest regressor on a table of any size."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from tasador.models import mllib
from tasador.models.forest import fit_forest
from tasador.models.importance import importances
from tasador.models.training import FitSpec, TrainingSet
from tasador.preparation.cleaning import DropColumns
from tasador.preparation.outliers import Clamp

# MLlib caches several values per row and tree, and every partition shuffles its aggregates for all nodes of a level,
# so it is only used up to this row count.
MLLIB_ROW_THRESHOLD = 1_000_000


def fit_lone_forest(
    data: TrainingSet, trees: int = 100, depth: int = 10
) -> mllib.FittedRegressor:
    """Fit bootstrapped trees with every feature eligible at each split.

    Large tables use :func:`fit_forest` with the same hyperparameters. Its bootstrap samples and split thresholds
    differ from MLlib's.
    """
    row_count, *label_range = (
        data.with_folds(1).selectExpr("count(*)", "min(label)", "max(label)").first()
    )
    if row_count <= MLLIB_ROW_THRESHOLD:
        return mllib.fit_regressor(data, mllib.random_forest(trees, depth, data.seed))
    forest = fit_forest(data, [FitSpec("forest", {"trees": trees, "depth": depth})])
    importance_df = importances(**forest.as_tables(data.rows.sparkSession))
    feature_importances = dict(importance_df.select("feature", "importance").collect())
    # Clamp predictions, since rounding error can push a mean of labels just outside the label range.
    stages = [
        forest,
        DropColumns(["model", "predicted_price"]),
        Clamp({"prediction": label_range}),
    ]
    return mllib.FittedRegressor(
        PipelineModel(stages),
        {name: feature_importances[name] for name in data.features},
    )
