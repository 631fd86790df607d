"""Deterministic hash-based assignment of rows to train/test splits and cross-validation folds.

A row's assignment depends only on its key and the seed, so it is stable across file layouts and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.market import DATASET, LISTING_KEY, SEED, TEST, TEST_FRACTION, TRAIN


def hash_uniform(key_col: str, seed: int, salt: str) -> Column:
    """Hash the key to a uniform value in [0, 1), using the first 32 bits of the MD5 of ``seed:salt:key``."""
    digest = F.md5(
        F.concat(F.lit(f"{seed}:{salt}:"), F.col(quoted(key_col)).cast("string"))
    )
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def assign_split(
    test_fraction: float = TEST_FRACTION, seed: int = SEED, key_col: str = LISTING_KEY
) -> Column:
    """Assign approximately ``test_fraction`` of the keys to ``test`` and the rest to ``train``."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    return F.when(hash_uniform(key_col, seed, "split") < test_fraction, TEST).otherwise(
        TRAIN
    )


def is_train() -> Column:
    return F.col(DATASET) == TRAIN


def is_test() -> Column:
    return F.col(DATASET) == TEST


def assign_fold(n_folds: int, seed: int = SEED, key_col: str = LISTING_KEY) -> Column:
    """Assign a zero-based cross-validation fold, independent of the train/test split."""
    return F.floor(hash_uniform(key_col, seed, "cv") * n_folds).cast("int")
