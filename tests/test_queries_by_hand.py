"""Test queries on small boundary-case inputs against hand-computed or brute-force expected results."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tasador.queries import evaluating, preparing, profiling, training

NAN, INF = math.nan, math.inf
VALID_LISTING = {
    "precio_venta": 100.0,
    "area": 1.0,
    "estrato": 3,
    "latitud": 4.7,
    "longitud": -74.1,
    "administracion": 5.0,
}


@pytest.fixture
def run(spark, small, tmp_path):
    """Run a query on tables given as lists of rows. Omitted columns are null and IDs start at 1."""

    def run_query(query, **tables) -> list[tuple]:
        for name, rows in tables.items():
            rows_with_ids = [
                {"codigo": n, "score_id": n, "landmark_id": n, **row}
                for n, row in enumerate(rows, start=1)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows_with_ids, pq.read_schema(small.path(name))),
                tmp_path / f"{name}.parquet",
            )
        return [tuple(row) for row in query(spark, str(tmp_path)).collect()]

    return run_query


def columns_to_rows(**columns) -> list[dict]:
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


def assert_rows_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, with numeric tolerance. The first two columns must form a unique key."""
    sorted_rows = (
        sorted(rows, key=lambda row: repr(row[:2])) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row == tuple(
            pytest.approx(value) if isinstance(value, (int, float)) else value
            for value in expected_row
        )


def test_landmark_distances_match_brute_force_haversine(spark, awkward):
    def read_within_city_bounds(name: str):
        pdf = awkward.read(name).toPandas()
        return pdf[pdf.latitud.between(4.4, 4.9) & pdf.longitud.between(-74.3, -74)]

    listings = read_within_city_bounds("listings")
    landmarks = read_within_city_bounds("landmarks").sort_values("landmark_id")
    actual = (
        preparing.landmark_distances(spark, awkward.folder)
        .toPandas()
        .set_index(["kind", "codigo"])
    )
    assert len(actual) == len(listings) * landmarks.kind.nunique()
    lat, lon = np.radians(listings[["latitud", "longitud"]].to_numpy().T[:, :, None])
    for kind, group in landmarks.groupby("kind"):
        landmark_lat, landmark_lon = np.radians(
            group[["latitud", "longitud"]].to_numpy().T
        )
        haversine = np.sin((lat - landmark_lat) / 2) ** 2
        haversine += (
            np.cos(lat) * np.cos(landmark_lat) * np.sin((lon - landmark_lon) / 2) ** 2
        )
        distances_m = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))
        nearest = actual.loc[kind].loc[listings.codigo]
        np.testing.assert_allclose(
            nearest.distance_m, distances_m.min(axis=1), atol=1e-6
        )
        assert (
            nearest.landmark_id.tolist()
            == group.landmark_id.iloc[distances_m.argmin(axis=1)].tolist()
        )


PROFILE_SCHEMA = "col_name string, role string, missing_pct double, outlier_pct double, skewness double, levels bigint"


def make_sample_listings() -> list[dict]:
    """Build listings with one price outlier (skewness 4) and two symmetric area outliers.

    Five administration fees and nine rents are null or non-finite.
    """
    varying_rows = columns_to_rows(
        precio_venta=[100.0] * 15 + [900.0],
        area=[50.0] * 14 + [10.0, 90.0],
        administracion=[5.0] * 11 + [None, None, None, NAN, INF],
        precio_arriendo=[1.0] * 7 + [None] * 9,
        barrio=[str(i) for i in range(16)],
    )
    constant_columns = dict.fromkeys(("habitaciones", "banos", "parqueaderos"), 1.0)
    constant_columns |= dict.fromkeys(
        ("localidad", "antiguedad", "tipo_propiedad"), "same"
    )
    return [VALID_LISTING | constant_columns | row for row in varying_rows]


def test_quality_report_flags_skew_outliers_and_missing_values(run):
    actual = run(profiling.profile_quality_report, listings=make_sample_listings())
    assert len(actual) == 14 and {row[7:] for row in actual} == {(8.0, "ALTA")}
    assert_rows_approx_equal(
        [row[:7] for row in actual if row[6] or row[0] == "barrio"],
        [
            ("precio_venta", "numeric", 0, 6.25, 4, None, ["skewed"]),
            ("area", "numeric", 0, 12.5, 0, None, ["outliers"]),
            ("administracion", "numeric", 31.25, 0, 0, None, ["missing"]),
            ("precio_arriendo", "numeric", 56.25, 0, 0, None, ["missing"]),
            ("barrio", "categorical", 0, None, None, 16, []),
        ],
    )


def test_preparation_advice(run):
    expected = [
        ("precio_venta", "log", 4),
        ("precio_venta", "winsorize", 6.25),
        ("area", "winsorize", 12.5),
        ("administracion", "impute_median", 31.25),
        ("precio_arriendo", "drop", 56.25),
        ("barrio", "target_encode", 16),
        *(
            (name, "one_hot", 1)
            for name in ("localidad", "antiguedad", "tipo_propiedad")
        ),
    ]
    assert_rows_approx_equal(
        run(profiling.preparation_advice, listings=make_sample_listings()), expected
    )


def test_filter_funnel_bounds_are_inclusive(run):
    overrides = [
        {"latitud": 4.55, "longitud": -74.2, "estrato": 1},
        {"latitud": 4.85, "longitud": -74.0, "estrato": 6},
        {"longitud": -74.3},
        {"longitud": -73.999},
        {"latitud": 4.9},
        {"latitud": 4.399},
        {"estrato": 7},
        {"area": NAN},
        {"precio_venta": INF},
        {"precio_venta": 0.0},
    ]
    actual = sorted(
        run(
            profiling.filter_funnel,
            listings=[VALID_LISTING | override for override in overrides],
        )
    )
    assert [row[3] for row in actual] == [10, 8, 7, 6, 5, 10, 8, 7, 6, 4, 2]
    assert [row[4] for row in actual] == [0, 2, 1, 1, 1, 0, 2, 1, 1, 2, 2]
    assert actual[-1] == ("strict", 5, "longitud", 2, 2, 20.0)


def test_matrix_diagnostics(run):
    actual = run(
        profiling.matrix_diagnostics,
        feature_rows=columns_to_rows(
            area=[None, NAN, INF, -INF, 2.0], banos=[1, 1, 1, 1, -3.0]
        ),
    )
    expected = [
        ("area", "feature", 5, 1, 1, 2, 2, 2, True),
        ("banos", "feature", 5, 0, 0, 0, -3, 1, False),
        ("log_precio_venta", "label", 5, 5, 0, 0, None, None, False),
    ]
    assert_rows_approx_equal(
        [row for row in actual if row[0] in ("area", "banos", "log_precio_venta")],
        expected,
    )


def test_top_categories_breaks_ties_by_code_point(run):
    barrios = [
        "z",
        "z",
        "",
        "a",
        "a ",
        "B",
        "c",
        "d",
        "e",
        "f",
        "g",
        "á",
        "h",
        None,
        None,
        None,
    ]
    ranked_categories = enumerate(
        ["z", "", "B", "a", "a ", "c", "d", "e", "f", "g"], start=1
    )
    expected = [
        ("barrio", name, rank, barrios.count(name), barrios.count(name) * 6.25, 12, 3)
        for rank, name in ranked_categories
    ]
    assert_rows_approx_equal(
        run(profiling.top_categories, listings=columns_to_rows(barrio=barrios)),
        expected,
    )


def test_price_by_category_truncates_columns_above_fifteen_levels(run):
    singleton_rows = [
        {"localidad": f"L{n:02}", "barrio": f"B{n:02}", "precio_venta": 1.0}
        for n in range(13)
    ]
    extra_rows = columns_to_rows(
        localidad="AAAAZ", barrio="aabbz", precio_venta=[0.0, 2.0, 10.0, NAN, None]
    )
    actual = run(profiling.price_by_category, listings=singleton_rows + extra_rows)
    barrios = [
        row[1] for row in sorted(actual, key=lambda row: row[2]) if row[0] == "barrio"
    ]
    assert barrios == ["b", "B00", "B01", "B02", "B03"]
    expected = [
        ("localidad", f"L{n:02}", n + 2, 1, 1, 1, None, 1, 1) for n in range(13)
    ]
    expected += [
        ("localidad", "A", 1, 3, 4, 2, math.sqrt(28), 0, 10),
        ("localidad", "Z", 15, 0, *[None] * 5),
    ]
    assert_rows_approx_equal([row for row in actual if row[0] == "localidad"], expected)


def test_outlier_bounds_are_fitted_sequentially_on_remaining_train_rows(run):
    rng = np.random.default_rng(3)
    area, fee, price = rng.uniform(20, 200, (3, 300))
    price[:10] = 0
    is_train = np.array(
        [
            hashlib.md5(f"42:split:{key}".encode()).hexdigest() >= "33333334"
            for key in range(1, 301)
        ]
    )
    retained = price > 0
    expected = [
        ("raw", is_train.sum(), (~is_train).sum(), None, None),
        ("valid", retained[is_train].sum(), retained[~is_train].sum(), None, None),
    ]
    for stage, values in {
        "area": area,
        "administracion": fee,
        "precio_m2": price / area,
    }.items():
        low, high = np.percentile(values[retained & is_train], [1, 99])
        retained = retained & (values >= low) & (values <= high)
        expected.append(
            (stage, retained[is_train].sum(), retained[~is_train].sum(), low, high)
        )
    listings = [
        VALID_LISTING | row
        for row in columns_to_rows(area=area, administracion=fee, precio_venta=price)
    ]
    assert_rows_approx_equal(
        run(preparing.diagnose_preparation, listings=listings), expected
    )


def test_unknown_age_bands_are_imputed_with_median(run):
    years_by_band = {
        "estrenar": 0,
        "Entre 1 y 5 anos": 3,
        "ENTRE 5 Y 10 ANOS": 7.5,
        "MAS DE 20 ANOS": 25,
    }
    input_bands = [*years_by_band, "MÁS DE 20 AÑOS", "ESTRENAR ", None]
    expected = [
        (key, band, band in years_by_band, years_by_band.get(band, 5.25))
        for key, band in enumerate(input_bands, start=1)
    ]
    assert_rows_approx_equal(
        run(preparing.age_band_years, listings=columns_to_rows(antiguedad=input_bands)),
        expected,
    )


def test_luxury_flag_is_set_above_case_sensitive_district_median(run):
    listings = columns_to_rows(
        localidad=[*"AAAaa", None, "A"],
        precio_venta=[2.0, 4, 6, 10, 30, 99, 0],
        area=[2.0] * 7,
    )
    expected = [
        (1, "A", 1, 2, 0),
        (2, "A", 2, 2, 0),
        (3, "A", 3, 2, 1),
        (4, "a", 5, 10, 0),
        (5, "a", 15, 10, 1),
    ]
    assert_rows_approx_equal(
        run(preparing.luxury_flag, listings=listings),
        [*expected, (6, None, 49.5, None, 0)],
    )


def test_one_hot_groups_rare_districts_and_skips_high_cardinality_columns(run):
    districts = ["Ten"] * 10 + ["Nine"] * 9 + [None]
    listings = columns_to_rows(
        localidad=districts,
        sector=[str(n % 10) for n in range(20)],
        barrio=[str(n % 11) for n in range(20)],
    )
    grouped_districts = ["Ten"] * 10 + ["OTROS"] * 9 + [None]
    expected = [
        (
            n + 1,
            district,
            [f"localidad_{district}"] * bool(district) + [f"sector_{n % 10}"],
            12,
        )
        for n, district in enumerate(grouped_districts)
    ]
    assert_rows_approx_equal(run(preparing.one_hot_auto, listings=listings), expected)


MODEL_TABLES = {
    "saved_models": columns_to_rows(
        model=["line", "tree"], family=["linear", "forest"], deployed=[False, True]
    ),
    "model_terms": columns_to_rows(
        model=["line"] * 2 + ["tree"] * 3, feature="ababc", weight=[-2.0, 2, 0, 0, 0]
    ),
    "model_nodes": columns_to_rows(
        model=["tree"] * 5,
        feature=["a", "b", "b", "c", None],
        gain=[1.0, 1, 2, NAN, 50],
    ),
}


def test_top_features(run):
    expected = [("line", "a", False, 1, 2), ("line", "b", False, 2, 2)]
    expected += [
        ("tree", "b", True, 1, 0.75),
        ("tree", "a", True, 2, 0.25),
        ("tree", "c", True, 3, 0),
    ]
    assert_rows_approx_equal(run(training.top_features, **MODEL_TABLES), expected)


def test_consensus_features(run):
    expected = [
        ("b", "line", 1, 2, 1.375),
        ("b", "tree", 1, 0.75, 1.375),
        ("c", "tree", 3, 0, 0),
    ]
    expected += [("a", "line", 2, 2, 1.125), ("a", "tree", 2, 0.25, 1.125)]
    assert_rows_approx_equal(run(training.consensus_features, **MODEL_TABLES), expected)


def score(
    listing_id: int, predicted_price: float, day: int = 2, dataset: str = "test"
) -> dict:
    """Build a prediction log row for a listing with an asking price of 100."""
    fields = {
        "label": math.log1p(100),
        "prediction": math.log1p(predicted_price),
        "fecha": datetime(2024, 1, day),
    }
    return {"codigo": listing_id, "model": "m", "dataset": dataset, **fields}


SCORING_TABLES = {
    "predictions": [
        score(1, 105.01),
        score(1, 300, day=1),
        score(2, 104.99),
        score(3, 110.01, dataset="train"),
        score(4, 90.01),
        score(9, 50),
        score(5, NAN),
    ],
    "listings": columns_to_rows(
        localidad=["N", "N", "S", None, "S"],
        barrio=["x", "x", "X", None, "y"],
        estrato=[3, 3, 9, None, 1],
    ),
}


def test_district_errors_include_repeated_and_unmatched_test_predictions(run):
    def compute_metrics(errors: list[float]) -> tuple:
        mae = np.abs(errors).mean()
        return (
            len(errors),
            100,
            np.mean(errors),
            np.sqrt(np.square(errors).mean()),
            mae,
            mae,
        )

    expected = [
        ("m", "N", *compute_metrics([-5.01, -200, -4.99])),
        ("m", "Desconocido", *compute_metrics([9.99, 50])),
    ]
    assert_rows_approx_equal(
        run(evaluating.district_model_errors, **SCORING_TABLES), expected
    )
