"""Single-pass, fixed-memory approximate profiling, for when exact statistics do not justify a second pass."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.operators.frames import create_local_df, unpivot_numeric, unpivot_text

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14


def _sketch_accuracy(rank_error: float) -> int:
    return math.ceil(2 / rank_error)


def _include_empty_columns(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with ``n = 0`` for each column that has no values."""
    columns_df = create_local_df(
        stats_df.sparkSession, [(name,) for name in columns], "col_name string"
    )
    return columns_df.join(F.broadcast(stats_df), "col_name", "left").fillna(0, ["n"])


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles over each column's ``n`` finite values, with relative rank error at most ``rank_error``."""
    estimates = F.percentile_approx(
        "value",
        [percentile / 100 for percentile in percentiles],
        _sketch_accuracy(rank_error),
    )
    stats_df = (
        unpivot_numeric(df, columns)
        .groupBy("col_name")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    return (
        _include_empty_columns(stats_df, columns)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("at", "percentile"))
        .selectExpr("col_name", "percentile", "n", "estimates[at] AS estimate")
    )


def approximate_medians(
    df: DataFrame, value_col: str, columns: Sequence[str], rank_error: float = 0.005
) -> DataFrame:
    """Estimate the median of ``value_col`` for each category of the given string columns."""
    unpivoted_df = unpivot_text(df, columns, keep=[value_col]).filter(
        "category IS NOT NULL"
    )
    median = F.percentile_approx(value_col, 0.5, _sketch_accuracy(rank_error)).alias(
        f"median_{value_col}"
    )
    return unpivoted_df.groupBy("col_name", "category").agg(
        F.count(value_col).alias("n"), median
    )


def approximate_categories(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Estimate each string column's cardinality and return its ``frequent`` values as a sorted array.

    The array includes every value above ``min_share`` of the ``n`` non-null values and none below half that share.
    The frequent-items sketch has an error under ``0.1 * min_share``, so a threshold of ``0.75 * min_share``
    satisfies both guarantees.
    """
    agg_exprs = (
        "count(*) AS n",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(category), {REGISTER_BITS})) AS levels_estimate",
        f"approx_top_k(category, {math.ceil(2 / min_share)}, {math.ceil(30 / min_share)}) AS leaders",
    )
    stats_df = (
        unpivot_text(df, columns)
        .filter("category IS NOT NULL")
        .groupBy("col_name")
        .agg(*map(F.expr, agg_exprs))
    )
    frequent_items_expr = (
        f"filter(leaders, leader -> leader.count >= {0.75 * min_share}D * n).item"
    )
    return _include_empty_columns(stats_df, columns).selectExpr(
        "col_name",
        "n",
        "coalesce(levels_estimate, 0) AS levels_estimate",
        f"coalesce(sort_array({frequent_items_expr}), array()) AS frequent",
    )
