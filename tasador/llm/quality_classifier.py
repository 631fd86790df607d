"""A quality classifier trained with weak supervision (Ratner et al. 2016), so no annotated documents are needed.

Overlapping heuristics vote on every document, and a label model converts the votes into soft labels. These train a
logistic regression on hashed words and word shapes, which also scores documents on which the heuristics abstain.
The classifier scores form, not meaning: fluent but offensive text is classified as good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasador.llm import corpus
from tasador.llm.arrays import map_slices, build_list_array, build_struct_array
from tasador.llm.corpus import materialize, text_or_empty
from tasador.llm.text_features import MEASURE_NAMES, WordShapes
from tasador.llm.weak_labels import Labeller, LabelModel, fit_label_model
from tasador.storage import checkpoint

# Each kind of junk (symbol spam, all caps, menus, keyword stuffing) triggers several labellers. This overlap lets
# the label model estimate their accuracies from their agreement.
LABELLERS = (
    Labeller("plain", good=0.8, junk=0.6),
    Labeller("fluent", good=0.7, junk=0.45),
    Labeller("symbolic", good=0.05, junk=0.2),
    Labeller("doubled_marks", good=0.03, junk=0.2),
    Labeller("capitals", good=0.1, junk=0.35),
    Labeller("stutter", good=0.08, junk=0.3, min_words=4),
    Labeller("echo", good=0.1, junk=0.25, min_words=10),
    Labeller("new_pairs", good=0.6, junk=0.3, min_words=20),
    Labeller("sentences", good=0.02, junk=0.004, min_words=80),
)

# Fixed so that the fitted weights do not depend on cluster size.
_TRAINING_PARTITIONS = 8


def _labeller_votes(text: Column, labellers: Sequence[Labeller]) -> Column:
    schema = ", ".join(["n_words long", *(f"{name} double" for name in MEASURE_NAMES)])
    measures_udf = F.arrow_udf(
        lambda texts: map_slices(texts, lambda chunk: WordShapes(chunk).measures()),
        schema,
    )
    return corpus.bound(
        measures_udf(text),
        lambda measures: F.array(*(labeller.vote(measures) for labeller in labellers)),
    )


def _vectorise(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    def to_sparse_vectors(texts: pa.Array) -> pa.Array:
        (row_indices, feature_indices, values), n_rows = WordShapes(texts).hashed(
            bits
        ), len(texts)
        return build_struct_array(
            type=np.zeros(n_rows, np.int8),
            size=np.full(n_rows, 2**bits, np.int32),
            indices=build_list_array(
                feature_indices.astype(np.int32), row_indices, n_rows
            ),
            values=build_list_array(values, row_indices, n_rows),
        )

    for batch in batches:
        yield pa.record_batch(
            {
                "features": map_slices(batch["text"], to_sparse_vectors),
                "good": batch["good"],
            }
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear classifier over hashed features, with the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is good, or zero if it has no words."""
        nonzero_indices = np.flatnonzero(self.weights)
        n_features = len(self.weights)
        intercept = self.intercept
        nonzero_weights = self.weights[nonzero_indices]

        def predict_batch(texts):
            weights = np.zeros(n_features)
            weights[nonzero_indices] = nonzero_weights

            def predict_slice(chunk: pa.Array) -> pa.Array:
                shapes = WordShapes(chunk)
                return pa.array(
                    (shapes.words.counts > 0)
                    * (1 + np.tanh((intercept + shapes.dot(weights)) / 2))
                    / 2
                )

            return map_slices(texts, predict_slice)

        return F.arrow_udf(predict_batch, "double")(F.coalesce(text, F.lit("")))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, its ``score`` from 0 to 1, and ``kept`` (whether it meets the threshold).

        Null, empty and blank texts score zero, and long texts are not truncated. Ids may be null or duplicated,
        other columns are ignored, and empty input returns an empty DataFrame.
        """
        scored = docs.select(
            corpus.doc_id(), self.probability(text_or_empty()).alias("score")
        )
        return scored.withColumn("kept", F.col("score") >= threshold)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that :meth:`score` marks as ``kept``, preserving all input columns."""
        return docs.filter(self.probability(text_or_empty()) >= threshold)


def _sample_training_texts(
    docs: DataFrame, votes_df: DataFrame, model: LabelModel, sample_size: int
) -> DataFrame:
    """Sample the ``sample_size`` distinct texts with the lowest hashes (``lot``), each with its soft label ``good``."""
    candidates = materialize(votes_df.distinct())
    # Hashes are uniform, so this cutoff keeps about twice the sample size and no task has to sort the whole corpus.
    cutoff = min(
        2**64 * (2 * sample_size + 100) // max(candidates.count(), 1) - 2**63, 2**63 - 1
    )
    sample = candidates.filter(F.col("lot") <= cutoff).orderBy("lot").limit(sample_size)
    sample = corpus.broadcast_if_small(
        sample.select("lot", model.posterior(F.col("votes")).alias("good"))
    )
    texts = docs.select(
        F.xxhash64(text_or_empty()).alias("lot"), text_or_empty().alias("text")
    )
    return texts.join(sample, "lot").select("text", "good").distinct()


def _fit_to_lowest_loss(
    estimator: LogisticRegression, examples: DataFrame
) -> LogisticRegressionModel:
    """Fit the estimator, refitting up to the best iteration if the final loss is more than 1% above the minimum.

    MLlib's L1 solver can diverge from its best solution when the classes are almost perfectly separable.
    """
    model = estimator.fit(examples)
    while (losses := model.summary.objectiveHistory)[-1] > 1.01 * min(losses):
        model = estimator.fit(examples, {estimator.maxIter: int(np.argmin(losses))})
    return model


def train_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 10_000,
    feature_bits: int = 16,
    penalty: float = 0.002,
    iterations: int = 30,
) -> QualityClassifier:
    """Fit the label model on the votes for all documents, and the classifier on up to ``sample_size`` distinct texts.

    The sample is selected by text hash, so it does not depend on ids or file layout. Texts on which every labeller
    abstains, such as null and empty ones, are excluded from training. If none remain, the model predicts the prior.
    """
    votes_df = docs.select(
        F.xxhash64(text_or_empty()).alias("lot"),
        _labeller_votes(text_or_empty(), labellers).alias("votes"),
    )
    votes_df = materialize(votes_df).filter(F.exists("votes", lambda vote: vote != 0))
    label_model = fit_label_model(votes_df, len(labellers))
    if votes_df.isEmpty():
        return QualityClassifier(
            np.zeros(2**feature_bits),
            math.log(label_model.good_share / (1 - label_model.good_share)),
            label_model,
        )

    schema = StructType().add("features", VectorUDT()).add("good", "double")
    sample = _sample_training_texts(
        docs, votes_df, label_model, sample_size
    ).repartition(_TRAINING_PARTITIONS)
    vectors = checkpoint(
        sample.mapInArrow(partial(_vectorise, bits=feature_bits), schema)
    )
    # Expand each soft label into two weighted examples, one per class.
    examples = vectors.selectExpr(
        "features", "stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, elasticNetParam=1.0, maxIter=iterations
    )
    lr_model = _fit_to_lowest_loss(
        estimator, examples.withColumn("weight", F.greatest("weight", F.lit(1e-6)))
    )
    return QualityClassifier(
        lr_model.coefficients.toArray(), lr_model.intercept, label_model
    )
