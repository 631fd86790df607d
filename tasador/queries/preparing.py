"""Queries that run the data preparation pipelines and their individual steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import market
from tasador.functions.literals import quoted
from tasador.functions.splits import is_train
from tasador.market import (
    AGE_BAND,
    AREA,
    BARRIO,
    CAPTURE_ID,
    DATASET,
    DISTRICT,
    FEATURES,
    ADMIN_FEE,
    LISTING_KEY,
    LABEL,
    PRICE,
    ROOM_COLUMNS,
    STRATUM,
    UNIT_PRICE,
)
from tasador.operators.frames import conform_to_schema
from tasador.plans import matrix, prepare
from tasador.preparation import (
    cleaning,
    encoding,
    features,
    imputing,
    outliers,
    validity,
)
from tasador.preparation.landmarks import nearest_landmarks
from tasador.preparation.scaling import RobustScaler
from tasador.sources.reports import report_summary, write_csv
from tasador.sources.tables import TableCatalog
from tasador.steps import Stage, find_step, fit_steps, load_steps, save_steps
from tasador.storage import scratch_folder

_PARSED_CELL_TYPE = "struct<col_name: string, raw_text: string, parsed: double>"


def _read_valid_listings(
    spark: SparkSession, sf_dir: str, rules: Sequence[validity.ValidationRule] = ()
) -> DataFrame:
    return TableCatalog(spark, sf_dir).listings().filter(validity.passes_rules(rules))


def _read_with_unit_price(
    spark: SparkSession,
    sf_dir: str,
    rules: Sequence[validity.ValidationRule] = validity.PRICE_AND_AREA_RULES,
) -> DataFrame:
    return features.AreaRatios([PRICE]).transform(
        _read_valid_listings(spark, sf_dir, rules)
    )


def _fit_pipeline(rows: DataFrame, *stages: Stage) -> PipelineModel:
    """Fit the stages and save the fitted pipeline for reuse."""
    model = fit_steps(rows, stages).model
    save_steps(rows.sparkSession, model, scratch_folder(rows.sparkSession, "fitted"))
    return model


def _add_prefix(prefix: str, *names: str) -> list[str]:
    return [f"{prefix}_{name}" for name in names]


def filter_valid_loose(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter to listings in or around the city that have a price and an area, keeping all columns."""
    return cleaning.NullifyNonFinite().transform(
        _read_valid_listings(spark, sf_dir, validity.LOOSE_RULES)
    )


def filter_valid_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter to listings in the urban area that have a price, an area and a valid stratum, keeping all columns."""
    return cleaning.NullifyNonFinite().transform(
        _read_valid_listings(spark, sf_dir, validity.STRICT_RULES)
    )


def drop_sparse_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop listing columns in which more than half of the values are missing."""
    return fit_steps(
        _read_valid_listings(spark, sf_dir),
        [cleaning.SparseColumnDropper(), cleaning.NullifyNonFinite()],
    ).rows


def parse_decimal_comma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each capture's coordinates and reported distances, returning null for anything but a plain decimal."""
    columns = (*market.COORDINATES, *market.DISTANCE_COLUMNS)
    return cleaning.ParseDecimals(columns).transform(
        TableCatalog(spark, sf_dir).captures(*columns)
    )


def log1p_shifted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-transform price, area and admin fee, first shifting each column to a minimum of 1 if needed."""
    transformed_df = fit_steps(
        _read_valid_listings(spark, sf_dir),
        [features.LogShifter((PRICE, AREA, ADMIN_FEE))],
    ).rows
    return transformed_df.select(
        LISTING_KEY, *_add_prefix("log", PRICE, AREA, ADMIN_FEE)
    )


def prepare_basic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return plausible listings with their core features and all missing values imputed."""
    return prepare.prepare_basic(_read_valid_listings(spark, sf_dir)).table.select(
        LISTING_KEY,
        PRICE,
        market.RENT,
        AREA,
        ADMIN_FEE,
        *ROOM_COLUMNS,
        STRATUM,
        *market.DISTANCE_COLUMNS,
        DISTRICT,
        BARRIO,
        AGE_BAND,
        "antiguedad_num",
        UNIT_PRICE,
        "amenities_score",
        "estrato_localidad",
    )


def prepare_standardised(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute, log-transform, winsorize, encode and standardise the listings.

    Output columns that depend on a dropped column are null.
    """
    return conform_to_schema(
        prepare.prepare_standardised(_read_valid_listings(spark, sf_dir)).table,
        """codigo bigint, precio_venta double, administracion double, log_precio_venta double, log_area double,
           log_administracion double, precio_m2 double, parqueaderos_por_area double, indicador_lujo int,
           localidad string, barrio_freq_encoded double, scaled_precio_venta double, scaled_area double,
           scaled_administracion double, scaled_estrato double, scaled_precio_m2 double""",
    )


def prepare_whole_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim, log-transform, cap, encode and robust-scale the listings using statistics from the whole table."""
    return prepare.prepare_whole_table(
        _read_valid_listings(spark, sf_dir), scratch_folder(spark, "prepared")
    ).table.select(
        LISTING_KEY,
        PRICE,
        AREA,
        ADMIN_FEE,
        *_add_prefix("log", PRICE, AREA, ADMIN_FEE),
        UNIT_PRICE,
        *ROOM_COLUMNS,
        AGE_BAND,
        "localidad_encoded",
        "barrio_grouped",
        "barrio_freq_encoded",
        *_add_prefix(
            "scaled", AREA, ADMIN_FEE, "parqueaderos", UNIT_PRICE, "localidad_encoded"
        ),
    )


def prepare_whole_table_untrimmed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the whole-table pipeline without trimming outliers, imputing missing admin fees with KNN (k=5)."""
    prepared = prepare.prepare_whole_table(
        _read_valid_listings(spark, sf_dir),
        scratch_folder(spark, "prepared"),
        trim=False,
    )
    return prepared.table.select(
        LISTING_KEY,
        PRICE,
        AREA,
        ADMIN_FEE,
        *_add_prefix("log", PRICE, AREA, ADMIN_FEE),
        UNIT_PRICE,
        *ROOM_COLUMNS,
        "localidad_encoded",
        "barrio_grouped",
        "barrio_freq_encoded",
        *_add_prefix(
            "scaled", AREA, ADMIN_FEE, "parqueaderos", UNIT_PRICE, "localidad_encoded"
        ),
    )


def whole_table_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the whole-table pipeline's feature matrix and label.

    The features are all numeric columns except price and the log columns, with missing values filled with 0.
    """
    return prepare.prepare_whole_table(
        _read_valid_listings(spark, sf_dir), scratch_folder(spark, "prepared")
    ).matrix


def whole_table_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the whole-table feature matrix without features that duplicate a scaled one or leak the listing's price."""
    return prepare.prepare_whole_table(
        _read_valid_listings(spark, sf_dir),
        scratch_folder(spark, "prepared"),
        narrow=True,
    ).matrix


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the reduced matrix and report whether each feature was kept or dropped as sparse, constant or collinear."""
    features_df = TableCatalog(spark, sf_dir).feature_rows()
    return matrix.select_features(
        features_df, scratch_folder(spark, "selected")
    ).as_table(spark)


def prepare_pre_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings that pass strict validation, with the features that need no fitted statistics."""
    return prepare.prepare_pre_split(_read_valid_listings(spark, sf_dir)).table.select(
        LISTING_KEY,
        BARRIO,
        PRICE,
        AREA,
        UNIT_PRICE,
        "banos_por_area",
        "habitaciones_por_area",
        "amenities_score",
        LABEL,
    )


def prepare_split_aware(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare train and test listings for modelling, fitting all statistics on the training set only."""
    return prepare.prepare_split_aware(
        _read_valid_listings(spark, sf_dir), scratch_folder(spark, "prepared")
    ).table.select(
        LISTING_KEY,
        DATASET,
        LABEL,
        AREA,
        UNIT_PRICE,
        ADMIN_FEE,
        "banos",
        "parqueaderos",
        "localidad_encoded",
        "barrio_freq_encoded",
        *_add_prefix(
            "scaled", AREA, ADMIN_FEE, "banos", "parqueaderos", "localidad_encoded"
        ),
    )


def prepare_new_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a pipeline on the stored listings, reload it, and use it to build model input from the valid captures."""
    output_dir = scratch_folder(spark, "prepared")
    prepared = prepare.prepare_split_aware(
        _read_valid_listings(spark, sf_dir), output_dir, price_blind=True
    )
    captures = load_steps(spark, f"{output_dir}/fitted").transform(
        TableCatalog(spark, sf_dir).feed().distinct()
    )
    return features.assemble_features(captures, prepared.features, key=CAPTURE_ID)


def diagnose_preparation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace row loss in the split-aware pipeline, reporting train and test row counts and fitted bounds per stage."""
    return prepare.trace_split_aware(_read_valid_listings(spark, sf_dir))


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign listings to a reproducible random 80/20 train/test split, with log price as the label."""
    return prepare.split_listings(
        _read_valid_listings(spark, sf_dir), scratch_folder(spark, "split")
    ).select(LISTING_KEY, DATASET, LABEL)


def convert_numeric_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect feed columns that contain decimal-comma numbers and return each capture's raw and parsed values."""
    catalog = TableCatalog(spark, sf_dir)
    parser = cleaning.NumericTextDetector(exclude=[market.ADDRESS]).fit(catalog.feed())
    report_summary(spark, {"converted_columns": parser.columns})
    captures = catalog.captures(*parser.columns).selectExpr("*", "struct(*) AS raw")
    cell_structs = (
        F.struct(F.lit(name), F.col("raw")[name], quoted(name)).cast(_PARSED_CELL_TYPE)
        for name in parser.columns
    )
    return parser.transform(captures).select(
        CAPTURE_ID, F.inline(F.array(*cell_structs).cast(f"array<{_PARSED_CELL_TYPE}>"))
    )


def age_band_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each listing's age band to years (case-insensitive), imputing the median for unknown bands."""
    listings = _read_valid_listings(spark, sf_dir)
    mapped_df = features.AgeInYears(market.AGE_YEARS, ignore_case=True).transform(
        listings
    )
    flagged_df = mapped_df.select(
        LISTING_KEY, AGE_BAND, F.isnotnull(features.AGE_YEARS).alias("mapped")
    )
    return features.AgeEstimator().fit(listings).transform(flagged_df)


def trim_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter feature rows to the training set's 1st to 99th percentile range, first by area and then by admin fee."""
    trimmed_df = matrix.trim_matrix(
        TableCatalog(spark, sf_dir).feature_rows(),
        (AREA, ADMIN_FEE),
        scratch_folder(spark, "trim"),
    )
    return trimmed_df.select(LISTING_KEY, DATASET, AREA, ADMIN_FEE, LABEL)


def cap_room_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cap each capture's room counts at the stored listings' 99th percentiles and count the capped values."""
    catalog = TableCatalog(spark, sf_dir)
    captures = (
        cleaning.NullifyNonFinite()
        .transform(catalog.captures(*ROOM_COLUMNS))
        .withColumn("stated", F.struct(*ROOM_COLUMNS))
    )
    capped_df = _fit_pipeline(
        catalog.listings(), outliers.PercentileCapper(ROOM_COLUMNS)
    ).transform(captures)
    capped_count_expr = " + ".join(
        f"if({name} < stated.{name}, 1, 0)" for name in ROOM_COLUMNS
    )
    return capped_df.selectExpr(
        CAPTURE_ID, *ROOM_COLUMNS, f"{capped_count_expr} AS capped"
    )


def winsorize_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return price and price per square metre alongside copies winsorized by rank at 1% in each tail."""
    prices_df = _read_with_unit_price(spark, sf_dir, validity.LOOSE_RULES).select(
        LISTING_KEY, PRICE, UNIT_PRICE
    )
    cols_to_winsorize = {
        f"winsorized_{name}": F.col(name) for name in (PRICE, UNIT_PRICE)
    }
    return fit_steps(
        prices_df.withColumns(cols_to_winsorize),
        [outliers.Winsorizer(list(cols_to_winsorize))],
    ).rows


def impute_median_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing capture values with the stored listings' medians and modes, and count them per row."""
    catalog = TableCatalog(spark, sf_dir)
    numeric_cols = (AREA, ADMIN_FEE, *ROOM_COLUMNS, STRATUM)
    categorical_cols = (DISTRICT, "sector", AGE_BAND, market.PROPERTY_TYPE)
    imputers = (
        imputing.MedianImputer(numeric_cols),
        imputing.ModeImputer(categorical_cols),
    )
    model = _fit_pipeline(
        catalog.listings(),
        imputers,
        imputing.FillMissing({BARRIO: market.UNKNOWN_PLACE}),
    )
    captures = catalog.captures(*numeric_cols, *categorical_cols, BARRIO)
    return model.transform(
        captures.withColumn(
            "filled", cleaning.count_missing_per_row(captures, captures.columns)
        )
    )


def _impute_fees_knn(listings: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    imputed_df = (
        imputing.NeighbourImputer(ADMIN_FEE, feature_cols)
        .fit(listings)
        .estimates(listings)
    )
    return imputed_df.selectExpr(
        LISTING_KEY,
        "coalesce(neighbours, array()) AS neighbours",
        "coalesce(array_size(neighbours), 0) AS donors",
        ADMIN_FEE,
    )


def impute_fee_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each missing admin fee with the mean of the five nearest neighbours.

    Distances use only the features that are present in both listings.
    """
    return _impute_fees_knn(
        _read_with_unit_price(spark, sf_dir), (*prepare.SIMILAR_BY, UNIT_PRICE)
    ).select(LISTING_KEY, ADMIN_FEE, "donors")


def approx_fee_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each missing admin fee from the five nearest neighbours by stratum, area and location, ignoring price.

    The neighbour join is cheap enough that no approximation is needed, so the neighbours are exact.
    """
    return _impute_fees_knn(
        _read_valid_listings(spark, sf_dir, validity.STRICT_RULES), prepare.SIMILAR_BY
    )


def clean_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute and standardise the labelled feature rows using training set statistics."""
    cleaned_df = matrix.clean_matrix(
        TableCatalog(spark, sf_dir).feature_rows(), scratch_folder(spark, "clean")
    )
    return cleaned_df.select(
        LISTING_KEY, DATASET, LABEL, *_add_prefix("scaled", *FEATURES)
    )


def drop_sparse_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep rows that have a label and most of their features, imputing missing values with training set medians."""
    filtered_df = cleaning.filter_mostly_complete(
        TableCatalog(spark, sf_dir).feature_rows(), FEATURES
    )
    with_missing_count_df = filtered_df.withColumn(
        "missing_features", cleaning.count_missing_per_row(filtered_df, FEATURES)
    )
    return matrix.filled(with_missing_count_df).rows.select(
        LISTING_KEY, DATASET, "missing_features", LABEL, *FEATURES
    )


def robust_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Centre all feature rows on the training set's median and scale them by its interquartile range."""
    features_df = TableCatalog(spark, sf_dir).feature_rows()
    scaled_df = _fit_pipeline(
        features_df.filter(is_train()), RobustScaler(FEATURES)
    ).transform(features_df)
    return scaled_df.select(LISTING_KEY, DATASET, *_add_prefix("scaled", *FEATURES))


def target_encode_district(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode district by mean stored listing price, for both the priced listings and new captures."""
    listings = _read_valid_listings(spark, sf_dir, [validity.HAS_PRICE])
    captures = TableCatalog(spark, sf_dir).captures(DISTRICT)
    combined_df = listings.selectExpr(
        f"'{market.TRAIN}' AS {DATASET}", f"{LISTING_KEY} AS row_id", DISTRICT
    ).union(captures.selectExpr("'new'", CAPTURE_ID, DISTRICT))
    encoder = find_step(
        _fit_pipeline(listings, encoding.TargetEncoder()), encoding.TargetEncoding
    )
    return encoder.with_fallback_flag(combined_df).withColumnRenamed(DATASET, "source")


def frequency_encode_barrio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency-encode each capture's neighbourhood using the stored listings, with and without pooling rare ones."""
    catalog = TableCatalog(spark, sf_dir)
    encoders = (
        encoding.FrequencyEncoder(output="barrio_share"),
        encoding.PooledFrequencyEncoder(),
    )
    return _fit_pipeline(catalog.listings(), encoders).transform(
        catalog.captures(BARRIO)
    )


def one_hot_aligned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode each capture's age band and property type as arrays aligned to the stored listings' categories."""
    catalog = TableCatalog(spark, sf_dir)
    train_df = catalog.listings().selectExpr(
        f"{LISTING_KEY} AS {CAPTURE_ID}", *prepare.ONE_HOT
    )
    encoder = encoding.OneHotEncoder(prepare.ONE_HOT).fit(train_df)
    aligned_df = conform_to_schema(
        encoder.transform(catalog.captures(*prepare.ONE_HOT)),
        encoder.transform(train_df).schema,
        0,
    )
    array_exprs = (
        f"CAST(array({', '.join(map(quoted, flag_cols.values()))}) AS array<int>) AS {column}_flags"
        for column, flag_cols in encoder.flags.items()
    )
    return aligned_df.selectExpr(CAPTURE_ID, *array_exprs)


def one_hot_auto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pool rare districts, one-hot encode string columns with at most ten categories, and list each row's active flags."""
    stages = [encoding.RarePooler(), encoding.AutoOneHotEncoder(keep=[DISTRICT])]
    model, encoded_df = fit_steps(_read_valid_listings(spark, sf_dir), stages)
    pooler, encoder = model.stages
    output_dir = scratch_folder(spark, "one-hot")
    write_csv(pooler.pooled(), f"{output_dir}/pooled_districts")
    report_summary(spark, {"encoded_columns": list(encoder.flags)}, output_dir)

    flags = sorted(
        (f"{column}_{level}", name)
        for column, flag_cols in encoder.flags.items()
        for level, name in flag_cols.items()
    )
    labels = F.array(
        *(F.when(F.expr(f"{quoted(name)} = 1"), label) for label, name in flags)
    ).cast("array<string>")
    return encoded_df.select(
        LISTING_KEY,
        DISTRICT,
        F.array_compact(labels).alias("active_flags"),
        F.lit(len(flags)).alias("flag_count"),
    )


def luxury_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag listings whose price per square metre exceeds their district's exact median."""
    unit_prices_df = _read_with_unit_price(spark, sf_dir).select(
        LISTING_KEY, DISTRICT, UNIT_PRICE
    )
    return features.LuxuryFlagger().fit(unit_prices_df).with_median(unit_prices_df)


def assemble_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble each valid listing's numeric columns, except price and rent, into a feature array with its log price."""
    valid_df = features.Log1p({PRICE: 0.0}).transform(
        _read_valid_listings(spark, sf_dir, validity.STRICT_RULES)
    )
    feature_names = features.get_feature_names(valid_df)
    report_summary(spark, {"features": feature_names})
    return features.assemble_features(valid_df, feature_names)


def landmark_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each listing's nearest landmark of each type and its distance in metres."""
    catalog = TableCatalog(spark, sf_dir)
    return nearest_landmarks(catalog.listings(), catalog.read("landmarks"))
