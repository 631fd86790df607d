"""Queries that profile the listings and the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import market
from tasador.market import (
    AREA,
    BARRIO,
    DISTRICT,
    ADMIN_FEE,
    LISTING_KEY,
    PRICE,
    PROFILED_CATEGORICAL_COLUMNS,
    PROFILED_NUMERIC_COLUMNS,
)
from tasador.operators.frames import create_local_df, repartition_small_scan
from tasador.plans import profile
from tasador.preparation import validity
from tasador.preparation.features import AreaRatios
from tasador.profiling import (
    categories,
    correlations,
    exports,
    numbers,
    overview,
    quality,
    sketches,
)
from tasador.session import run_concurrently
from tasador.sources.tables import TableCatalog
from tasador.storage import scratch_folder


def _read_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TableCatalog(spark, sf_dir).listings()


def profile_market_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the market report and return the top ten districts by mean price."""
    districts_df = profile.market_report(
        _read_listings(spark, sf_dir), scratch_folder(spark, "market")
    )["districts"]
    return districts_df.select(
        DISTRICT,
        "place",
        "price_count",
        "mean_price",
        "median_price",
        "mean_area",
        "mean_estrato",
    )


def profile_outlier_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the outlier report and return each core numeric column's outliers by IQR fences and by z-score."""
    return profile.outlier_report(
        _read_listings(spark, sf_dir), scratch_folder(spark, "outliers")
    )["outliers"]


def profile_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the data quality report and return each profiled column's issues with the table's score and grade."""
    return profile.quality_report(
        _read_listings(spark, sf_dir), scratch_folder(spark, "quality")
    )["assessment"]


def profile_mixed_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the numeric columns of the listings, the feed and each CSV export.

    Reports absent columns, missing and unparseable values, and value ranges.
    """
    catalog = TableCatalog(spark, sf_dir)
    unpivoted_exports = [
        exports.unpivot_table(
            catalog.read(name),
            F.lit(name),
            create_local_df(spark, [[name]], "source string"),
        )
        for name in ("listings", "listing_feed")
    ]
    unpivoted_exports.append(
        exports.unpivot_csv_lines(
            catalog.read("listing_lines"), F.concat(F.lit("file_"), "file_id")
        )
    )
    return profile.exports_report(unpivoted_exports, scratch_folder(spark, "exports"))


def feed_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure weekly drift for each feed column, using the stored listings as the baseline."""
    catalog = TableCatalog(spark, sf_dir)
    output_dir = scratch_folder(spark, "drift")
    return profile.drift_report(catalog.feed(), output_dir, catalog.listings())


def column_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each listing column's role, its missing rate, and whether it is too sparse to keep."""
    return overview.column_overview(_read_listings(spark, sf_dir)).drop("data_type")


def dataset_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the listings' row count and their column counts by role and data type."""
    return overview.type_counts(overview.column_overview(_read_listings(spark, sf_dir)))


def price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, range, mean and exact median of all asking prices."""
    return numbers.price_summary(_read_listings(spark, sf_dir))


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute moments and exact percentiles of the numeric columns, with flags for skew, dispersion and outliers."""
    return numbers.describe(
        _read_listings(spark, sf_dir), PROFILED_NUMERIC_COLUMNS
    ).select(
        "col_name",
        "n",
        "mean",
        "std",
        "min_value",
        *(f"p{p}" for p in numbers.PERCENTS),
        "max_value",
        "skewness",
        "kurtosis",
        "cv",
        "iqr",
        "high_skew",
        "high_cv",
        "many_outliers",
    )


def numeric_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute histograms of price, area, bedrooms, bathrooms and admin fee, using 30 equal-width bins."""
    return numbers.histograms(
        _read_listings(spark, sf_dir), (PRICE, AREA, "habitaciones", "banos", ADMIN_FEE)
    )


def price_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for asking price, overall and by district, age band and property type."""
    return categories.price_boxes(
        _read_listings(spark, sf_dir), (DISTRICT, market.AGE_BAND, market.PROPERTY_TYPE)
    )


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column, with its cardinality and null count."""
    return categories.most_frequent(
        categories.category_counts(
            _read_listings(spark, sf_dir), PROFILED_CATEGORICAL_COLUMNS
        )
    )


def price_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute price statistics per category, keeping only the five most expensive for high-cardinality columns."""
    return categories.prices_by_category(
        _read_listings(spark, sf_dir), PROFILED_CATEGORICAL_COLUMNS
    )


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns and flag collinear pairs."""
    correlations_df = correlations.correlation_matrix(
        repartition_small_scan(_read_listings(spark, sf_dir), LISTING_KEY),
        PROFILED_NUMERIC_COLUMNS,
    )
    return correlations_df.select("col_a", "col_b", "n", "r", "collinear")


def price_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the numeric columns by correlation with price, including each one's trend line and correlation strength."""
    column_pairs = [(PRICE, name) for name in PROFILED_NUMERIC_COLUMNS if name != PRICE]
    return correlations.target_relationships(
        correlations.relate(_read_listings(spark, sf_dir), column_pairs),
        PRICE,
        len(column_pairs),
    )


def preparation_advice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use the column profile to recommend what to drop, impute, log-transform and winsorize, and which encodings to use."""
    listings = _read_listings(spark, sf_dir).select(
        *PROFILED_NUMERIC_COLUMNS, *PROFILED_CATEGORICAL_COLUMNS
    )
    overview_df, numeric_stats_df = run_concurrently(
        spark,
        [
            lambda: overview.column_overview(listings),
            lambda: numbers.describe(listings, PROFILED_NUMERIC_COLUMNS),
        ],
    )
    cardinality_df = categories.level_counts(
        categories.category_counts(listings, PROFILED_CATEGORICAL_COLUMNS)
    )
    return quality.advise(
        quality.column_profile(overview_df, numeric_stats_df, cardinality_df)
    )


def matrix_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing and infinite values, ranges and zero variance in the feature matrix, as a check before training."""
    return overview.matrix_diagnostics(
        TableCatalog(spark, sf_dir).feature_rows(), market.FEATURES, market.LABEL
    )


def filter_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the listings remaining after each successive rule in the loose and strict validation rule sets."""
    return validity.validation_funnel(
        _read_listings(spark, sf_dir),
        {"loose": validity.LOOSE_RULES, "strict": validity.STRICT_RULES},
    )


def approx_numeric_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the profiled percentiles in a single pass, with a rank error of at most 0.1%."""
    return sketches.approximate_percentiles(
        _read_listings(spark, sf_dir), PROFILED_NUMERIC_COLUMNS, numbers.PERCENTS
    )


def approx_category_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each string column's cardinality and values above 1% frequency in a single pass, to plan encodings."""
    return sketches.approximate_categories(
        _read_listings(spark, sf_dir), (*market.CATEGORICAL_COLUMNS, market.ADDRESS)
    )


def approx_local_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median price per square metre for each district and neighbourhood in a single pass."""
    unit_prices_df = AreaRatios([PRICE]).transform(
        _read_listings(spark, sf_dir).filter(
            validity.passes_rules(validity.PRICE_AND_AREA_RULES)
        )
    )
    return sketches.approximate_medians(
        unit_prices_df, market.UNIT_PRICE, (DISTRICT, BARRIO)
    )
