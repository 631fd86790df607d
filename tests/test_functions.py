from __future__ import annotations

import hashlib
import math
from statistics import NormalDist

import pytest

from tasador.functions import numbers, splits
from tasador.functions.normal import add_normal_quantile
from tests.compare import column


@pytest.fixture(scope="module")
def evaluate(table):
    def evaluate_expression(expression, data_type, *values):
        return column(
            table(f"x {data_type}", *values).select(expression.alias("y")), "y"
        )

    return evaluate_expression


def test_parse_decimal_accepts_only_plain_decimals(evaluate):
    inputs = (
        "4,65",
        " -74.1 ",
        "5.",
        ",5",
        "1.234,5",
        "$ 12,5 m",
        "1e3",
        "NaN",
        "4,6\n",
        "",
        "9" * 400,
        None,
    )
    assert (
        evaluate(numbers.parse_decimal("x"), "string", *inputs)
        == [4.65, -74.1, 5.0, 0.5] + [None] * 8
    )


def test_salvage_decimal_strips_units_and_rejects_ambiguous_values(evaluate):
    inputs = ("4,65", "$ 12,5 m", "CL 10,20", "aprox. 250", "1.234,5", "100-200", "-")
    assert evaluate(numbers.salvage_decimal("x"), "string", *inputs) == [
        4.65,
        12.5,
        10.2,
        0.25,
        None,
        None,
        None,
    ]


def test_log_to_price_clips_extremes_and_returns_null_for_non_finite_values(evaluate):
    prices = evaluate(
        numbers.log_to_price("x"),
        "double",
        0.0,
        812.5,
        -812.5,
        math.inf,
        math.nan,
        None,
    )
    assert prices == pytest.approx([0.0, math.exp(100), -1.0, None, None, None])


def test_clamp_preserves_nulls_and_supports_open_bounds(evaluate):
    assert evaluate(numbers.clamp("x", None, 3.0), "double", -9.0, 3.0, 4.0, None) == [
        -9.0,
        3.0,
        3.0,
        None,
    ]


def test_split_and_fold_are_assigned_by_hash_of_seed_and_key(evaluate):
    def hash_to_uniform(salt, key):
        return int(hashlib.md5(f"7:{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32

    keys = range(-5, 300)
    assert evaluate(splits.assign_split(0.3, 7, "x"), "bigint", *keys) == [
        "test" if hash_to_uniform("split", key) < 0.3 else "train" for key in keys
    ]
    assert evaluate(splits.assign_fold(5, 7, "x"), "bigint", *keys) == [
        int(5 * hash_to_uniform("cv", key)) for key in keys
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.assign_split(20)


def test_normal_quantiles_match_standard_library(table):
    probabilities = [1e-15, 1e-9, 0.001, 0.074, 0.075, 0.3, 0.5, 0.925, 0.99, 1 - 1e-12]
    actual = column(
        add_normal_quantile(table("p double", *probabilities), "p", "z"), "z"
    )
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-13
    )
