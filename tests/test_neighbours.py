"""Compare nearest-neighbour search with a brute-force reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from tasador.queries.preparing import approx_fee_neighbours, filter_valid_strict


def brute_force_knn(queries: np.ndarray, donors: np.ndarray, k: int) -> list[list[int]]:
    neighbours = []
    for query in queries:
        squared_diffs = (donors - query) ** 2
        shared_dims = (~np.isnan(squared_diffs)).sum(axis=1)
        candidates = sorted(
            (np.nansum(squared_diffs[i]) * len(query) / shared_dims[i], i)
            for i in np.flatnonzero(shared_dims)
        )
        neighbours.append([int(index) for _, index in candidates[:k]])
    return neighbours


def grid_points(max_rows: int):
    coordinates = st.sampled_from([np.nan, -50.0, 0.0, 1.0, 2.0, 3.0, 4.0, 1000.0])
    return arrays(
        float,
        st.tuples(st.integers(1, max_rows), st.just(3)),
        elements=coordinates,
        fill=st.nothing(),
    )


def make_point_cloud(seed: int, n: int) -> np.ndarray:
    """Generate points with very different scales per axis, about a third duplicates, and some missing values."""
    rng = np.random.default_rng(seed)
    points = np.rint(rng.normal(size=(n, 3)) * [2, 30, 40])
    points[rng.random(n) < 1 / 3] = [0, 5, 5]
    points[rng.random(points.shape) < [0.05, 0.05, 0.002]] = np.nan
    return points


def test_fee_imputation_uses_five_nearest_neighbours_ignoring_price(spark, awkward):
    valid_df = filter_valid_strict(spark, awkward.folder).toPandas().set_index("codigo")
    points = valid_df[["estrato", "area", "latitud", "longitud"]]
    donors = points[valid_df.administracion.notna()]
    actual = approx_fee_neighbours(spark, awkward.folder).collect()
    assert sorted(row.codigo for row in actual) == sorted(
        valid_df.index[valid_df.administracion.isna()]
    )
    for row in actual:
        distances = pd.Series(
            np.linalg.norm(donors - points.loc[row.codigo], axis=1), donors.index
        )
        assert len(set(row.neighbours)) == row.donors == 5
        np.testing.assert_allclose(distances[row.neighbours], distances.nsmallest(5))
        assert row.administracion == pytest.approx(
            valid_df.administracion[row.neighbours].mean()
        )
