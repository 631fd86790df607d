"""Skew-aware joins of per-group statistics back to their rows, for any number and size of groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tasador.functions.literals import quoted
from tasador.storage import store_with_metrics

BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 10_000
SALT = "_lane"


def _size_in_bytes_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, NumericType):
            return f"16L + coalesce(8L * array_size({value_sql}), 0)"
        element_size = _size_in_bytes_sql("_element", data_type.elementType)
        return f"16L + coalesce(aggregate({value_sql}, 0L, (_total, _element) -> _total + {element_size}), 0)"
    return "16L"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return F.expr(
        " + ".join(
            _size_in_bytes_sql(quoted(field.name), field.dataType)
            for field in df.schema
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether an already materialized DataFrame is within the broadcast threshold."""
    return (
        df.select(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0
    ) <= BROADCAST_BYTES


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and check, in the same pass, whether it is within the broadcast threshold."""
    df, (size_bytes,) = store_with_metrics(df, F.sum(estimate_row_bytes(df)))
    return df, (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the threshold."""
    df, is_small = _materialize_and_check_size(df)
    return F.broadcast(df) if is_small else df


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A table with at most one row per join key, for null-safe joins to large, skewed tables."""

    table: DataFrame
    keys: Sequence[str]
    small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Build a lookup table by materializing and measuring a DataFrame whose size depends on the data."""
        df, is_small = _materialize_and_check_size(df)
        return cls(df, keys, is_small)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the lookup table to ``rows``.

        A small table is broadcast. For a large one, only the hot-key entries are broadcast, so that rows with
        those keys avoid the shuffle and the shuffle join on the remaining keys is balanced.
        """
        if self.small:
            return _null_safe_join(rows, F.broadcast(self.table), self.keys, "left")
        keys = [quoted(key) for key in self.keys]
        key_counts = rows.groupBy(keys).agg(F.count("*").alias("_rows"))
        hot_keys = broadcast_if_small(
            key_counts.orderBy(F.desc("_rows")).limit(HOT_KEYS).select(keys)
        )
        hot_entries = broadcast_if_small(
            _null_safe_join(self.table, hot_keys, self.keys, "left_semi")
        )
        hot_df = _null_safe_join(
            _null_safe_join(rows, hot_keys, self.keys, "left_semi"),
            hot_entries,
            self.keys,
            "left",
        )
        cold_df = _null_safe_join(
            _null_safe_join(rows, hot_keys, self.keys, "left_anti"),
            self.table,
            self.keys,
            "left",
        )
        return hot_df.unionByName(cold_df)


def join_group_stats(
    rows: DataFrame, figures: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each group's statistics to its rows. Unlike a window aggregate, no group has to fit in one task."""
    return Lookup.of(figures, keys).attach(rows)


def salt_skewed_keys(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    max_salts: int = 2**30,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides of a join or cogroup, targeting ``rows_per_salt`` rows per salted key.

    The distinct ``rows`` of a skewed key are hashed across as many salt values as needed, up to ``max_salts``, and
    the key's rows in ``other_df`` are replicated for each salt value.
    """
    num_salts = F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(max_salts)).alias(
        "_lanes"
    )
    skewed_keys = Lookup.of(
        rows.groupBy(*keys).agg(num_salts).filter("_lanes > 1"), keys
    )
    row_salt_sql = "pmod(xxhash64(*), coalesce(_lanes, 1))"
    all_salts_sql = "explode(sequence(0, coalesce(_lanes, 1) - 1))"
    return (
        skewed_keys.attach(rows).withColumn(SALT, F.expr(row_salt_sql)).drop("_lanes"),
        skewed_keys.attach(other_df)
        .withColumn(SALT, F.expr(all_salts_sql))
        .drop("_lanes"),
    )
