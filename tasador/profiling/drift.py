"""Measure data drift between new captures and the stored listings with a per-column population stability index (PSI).

Preprocessing steps and models fitted on the listings become stale as PSI grows; 0.1 and 0.25 are the conventional
thresholds for moderate and significant drift.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import storage
from tasador.functions.literals import number, quoted
from tasador.functions.numbers import finite_or_null
from tasador.market import CORE_NUMERIC_COLUMNS, PROFILED_CATEGORICAL_COLUMNS
from tasador.operators.frames import numeric_columns, text_columns
from tasador.operators.joins import join_group_stats
from tasador.operators.quantiles import distributions
from tasador.session import run_concurrently
from tasador.sources.reports import read_summary, report_summary

DECILES = range(10, 100, 10)
# A category gets its own bin if it appears in more than this percentage of the listings.
MIN_CATEGORY_PERCENT = 1
# Lower bound on bin shares, so that an empty bin contributes a large but finite amount to PSI.
MIN_BIN_SHARE = 0.0001
MISSING_BIN, OTHER_BIN = "missing", "other"

_VALUE_KEYS = ["col_name", "value", "category"]


def _value_counts(
    df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    *group_keys: str,
) -> DataFrame:
    """Count rows as ``n`` per column and ``value`` or ``category``. Absent columns are treated as all null."""
    df = df.withColumns(
        {
            name: F.lit(None)
            for name in (*numeric_cols, *text_cols)
            if name not in df.columns
        }
    )

    def to_value_struct(name: str) -> Column:
        value, category = (
            (finite_or_null(name), F.lit(None))
            if name in numeric_cols
            else (F.lit(None), F.col(quoted(name)))
        )
        return F.struct(F.lit(name), value, category).cast(
            "struct<col_name: string, value: double, category: string>"
        )

    unpivoted_df = df.select(
        *group_keys,
        F.inline(F.array(*map(to_value_struct, (*numeric_cols, *text_cols)))),
    )
    return unpivoted_df.groupBy(*group_keys, *_VALUE_KEYS).agg(F.count("*").alias("n"))


def _default_bin(bin_edges: Mapping[str, Sequence[float]]) -> Column:
    """Bin numeric values by the number of edges below them, and assign all categories to ``OTHER_BIN``."""
    bin_expr = F.when(F.isnotnull("category"), OTHER_BIN)
    for name, edges in bin_edges.items():
        bin_index_sql = " + ".join(
            ["0", *(f"int({number(edge)} < value)" for edge in edges)]
        )
        bin_expr = bin_expr.when(
            F.isnotnull("value") & (F.col("col_name") == name),
            F.expr(f"string({bin_index_sql})"),
        )
    return bin_expr.otherwise(MISSING_BIN)


@dataclass(frozen=True)
class DriftBaseline:
    """The listings' reference distribution: numeric bin edges (``cuts``) and every distinct value with its bin."""

    rows: int
    cuts: Mapping[str, Sequence[float]]
    texts: Sequence[str]
    values: DataFrame

    @classmethod
    def store(
        cls,
        listings: DataFrame,
        folder: str,
        numeric_cols: Sequence[str] = CORE_NUMERIC_COLUMNS,
        text_cols: Sequence[str] = PROFILED_CATEGORICAL_COLUMNS,
    ) -> None:
        """Bin the listings, using exact deciles for numeric columns, and write the baseline for :meth:`load`."""
        spark = listings.sparkSession
        numeric_cols = numeric_columns(listings, numeric_cols)
        text_cols = text_columns(listings, text_cols)
        column_dists, row_count = run_concurrently(
            spark,
            [partial(distributions, listings, numeric_cols, DECILES), listings.count],
        )
        bin_edges = {
            name: [
                dist.by_rank[-(-dist.n * percent // 100) - 1]
                for percent in DECILES
                if dist.n
            ]
            for name, dist in column_dists.items()
        }
        category_bin = F.when(
            F.col("n") * 100 > row_count * MIN_CATEGORY_PERCENT,
            F.concat(F.lit("="), "category"),
        )
        values_df = _value_counts(listings, numeric_cols, text_cols).withColumn(
            "bin", F.coalesce(category_bin, _default_bin(bin_edges))
        )
        storage.stored(values_df, f"{folder}/values")
        report_summary(
            spark, {"rows": row_count, "cuts": bin_edges, "texts": text_cols}, folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DriftBaseline:
        return cls(
            **read_summary(spark, folder), values=spark.read.parquet(f"{folder}/values")
        )

    def shares(self, captures: DataFrame, period_col: str) -> DataFrame:
        """Return the baseline and capture shares, with capture counts, per ``period_col``, ``col_name`` and ``bin``.

        ``captures`` is the period total, ``n`` the bin count, and ``unseen`` the part of ``n`` with values not in the baseline.
        """
        counts_df = _value_counts(captures, list(self.cuts), self.texts, period_col)
        join_condition = [
            counts_df[name].eqNullSafe(F.col("known")[name]) for name in _VALUE_KEYS
        ]
        binned_df = storage.staged(
            counts_df.join(
                self.values.select(F.struct("*").alias("known")), join_condition, "left"
            )
            .withColumn("bin", F.coalesce("known.bin", _default_bin(self.cuts)))
            .groupBy(period_col, "col_name", "bin")
            .agg(
                F.expr("sum(n) AS n"),
                F.expr(
                    f"sum(if(known IS NULL AND bin != '{MISSING_BIN}', n, 0)) AS unseen"
                ),
            )
        )
        totals_df = binned_df.groupBy(period_col, "col_name").agg(
            F.sum("n").alias("captures")
        )
        baseline_df = self.values.groupBy("col_name", "bin").agg(
            F.sum("n").alias("listings")
        )
        all_bins_df = binned_df.join(
            totals_df.drop("captures").join(baseline_df, "col_name"),
            [period_col, "col_name", "bin"],
            "full",
        )
        return join_group_stats(
            all_bins_df.fillna(0, ["n", "unseen", "listings"]),
            totals_df,
            [period_col, "col_name"],
        ).selectExpr(
            period_col,
            "col_name",
            "bin",
            "captures",
            "n",
            "unseen",
            f"try_divide(listings, {self.rows}) AS listing_share",
            "n / captures AS capture_share",
        )


def population_stability_index(shares_df: DataFrame, period_col: str) -> DataFrame:
    """Aggregate :meth:`DriftBaseline.shares` into counts and ``psi`` (null for an empty baseline) per period and column."""
    expected, actual = (
        f"greatest({side}_share, {number(MIN_BIN_SHARE)})"
        for side in ("listing", "capture")
    )
    return shares_df.groupBy(period_col, "col_name").agg(
        F.expr("max(captures) AS captures"),
        F.expr(f"sum(if(bin = '{MISSING_BIN}', n, 0)) AS missing_count"),
        F.expr("sum(unseen) AS unseen_count"),
        F.expr(
            f"sum(({actual} - {expected}) * ln({actual} / {expected})) FILTER (WHERE listing_share IS NOT NULL) AS psi"
        ),
    )
