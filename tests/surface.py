"""A small training set for tree models, with one continuous feature and one with four distinct values."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tasador.models.training import TrainingSet

N_ROWS = 2_000


def make_surface_training_set(spark) -> TrainingSet:
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=N_ROWS),
            "b": rng.integers(0, 4, N_ROWS) * 1.0,
            "codigo": range(N_ROWS),
        }
    )
    pdf["y"] = pdf.a * pdf.b + rng.normal(size=N_ROWS)
    return TrainingSet(spark.createDataFrame(pdf), ["a", "b"], "y")
