from __future__ import annotations

import math

import pytest

from tasador.models.model_set import ModelSet, PriceModel
from tasador.signals import rules
from tasador.sources.reports import read_csv
from tests.compare import column


def test_thresholds_are_exclusive_and_null_price_gap_yields_hold(table):
    price_pairs = [
        (100, predicted) for predicted in (105, 106, 110, 111, 95, 94, 90, 89, None)
    ] + [(0, 50)]
    signals_df = rules.with_signals(
        table("actual double, predicted double", *price_pairs)
    )
    assert [f"{row.signal} {row.confidence}" for row in signals_df.collect()] == [
        "MANTENER BAJA",
        "COMPRA MEDIA",
        "COMPRA MEDIA",
        "COMPRA ALTA",
        "MANTENER BAJA",
        "VENTA MEDIA",
        "VENTA MEDIA",
        "VENTA ALTA",
        "MANTENER BAJA",
        "MANTENER BAJA",
    ]
    assert column(rules.opportunities(signals_df, "ALTA"), "predicted") == [111, 89]


@pytest.fixture(scope="module")
def model() -> ModelSet:
    linear_model = PriceModel(
        "per_metre", "linear", 0.0, {"area": 1_000.0}, log_target=False, deployed=True
    )
    return ModelSet(
        ["area"], [linear_model, linear_model._replace(name="retired", deployed=False)]
    )


@pytest.fixture(scope="module")
def rows(table):
    id_area_pairs = enumerate((100, 108, 150, 120, 93, 40))
    return table(
        "codigo int, area double, log_precio_venta double",
        *((*pair, math.log1p(100_000)) for pair in id_area_pairs),
    )
