"""Ranks, running sums and top-k rows for groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tasador.functions.literals import quoted
from tasador.operators.joins import join_group_stats
from tasador.storage import checkpoint

BLOCK = "_block"
POSITION = "_position"
BLOCKS_PER_PARTITION = 4
_SUM_IN_BLOCK = "_sum_in_block"

SortOrder = Sequence[Column | str]


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, summed: str | None = None
) -> DataFrame:
    """Add each row's 1-based rank in its group (``place``) and the ``group_size``. ``order_by`` must leave no ties.

    If ``summed`` is given, also add that column's ``running_sum`` and ``group_sum``.
    Range partitioning splits each group into evenly sized sorted blocks, so only block totals go to a single task.
    """
    sort_columns = [*keys, *order_by]
    blocks = (
        df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {BLOCK: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
        )
    )
    # Range bounds come from a random sample, so checkpoint the blocks before they are read twice.
    return rank_sorted_blocks(checkpoint(blocks), keys, summed)


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], summed: str
) -> DataFrame:
    """Like :func:`rank_within_groups`, but with one shuffle instead of two.

    Supports ascending order only, and ``df`` should be cheap to read twice.
    """
    block_window = (
        Window.partitionBy(BLOCK, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    blocks = df.withColumn(BLOCK, _assign_block(df, [*keys, *order_by]))
    blocks = blocks.withColumns(
        {
            POSITION: F.row_number().over(block_window),
            _SUM_IN_BLOCK: F.sum(summed).over(block_window),
        }
    )
    return rank_sorted_blocks(checkpoint(blocks), keys, summed)


def _assign_block(df: DataFrame, sort_columns: Sequence[str]) -> Column:
    """Return each row's block ID: the number of sampled bounds that sort before it, found by binary search.

    Unlike a range partition, this expression can serve as a window's partition key.
    """
    sort_key = F.struct(*sort_columns)
    num_bounds = BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = (
        df.select(sort_key.alias("bound"))
        .orderBy(F.xxhash64("bound"))
        .limit(num_bounds)
    )
    bound_type = sample.schema["bound"].dataType
    bounds = F.array(
        *(F.struct(*map(F.lit, row.bound)).cast(bound_type) for row in sample.collect())
    )
    bounds = F.sort_array(bounds.cast(ArrayType(bound_type)))

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(num_bounds.bit_length()))]),
        F.lit(0),
        advance_search,
    )


def rank_sorted_blocks(
    blocks: DataFrame, keys: Sequence[str], summed: str | None = None
) -> DataFrame:
    """Like :func:`rank_within_groups`, for rows already ordered by ``BLOCK`` and consecutive ``POSITION`` values."""
    block_keys = [*keys, BLOCK]
    group_window = Window.partitionBy(*keys).orderBy(BLOCK)
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    totals = [F.count("*").alias("_rows"), F.min(POSITION).alias("_first")]
    offsets = [
        (
            F.coalesce(F.sum("_rows").over(preceding_blocks), F.lit(0))
            + 1
            - F.col("_first")
        ).alias("_place_offset"),
        F.sum("_rows").over(all_blocks).alias("group_size"),
    ]
    if summed:
        totals.append(F.sum(summed).alias("_sum"))
        offsets.append(
            F.coalesce(F.sum("_sum").over(preceding_blocks), F.lit(0)).alias(
                "_sum_offset"
            )
        )
        offsets.append(F.sum("_sum").over(all_blocks).alias("group_sum"))

    result = join_group_stats(
        blocks,
        blocks.groupBy(block_keys).agg(*totals).select(*block_keys, *offsets),
        block_keys,
    )
    if summed:
        running_window = (
            Window.partitionBy(block_keys)
            .orderBy(POSITION)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sum_in_block = (
            F.col(_SUM_IN_BLOCK)
            if _SUM_IN_BLOCK in blocks.columns
            else F.sum(summed).over(running_window)
        )
        result = result.withColumn("running_sum", F.col("_sum_offset") + sum_in_block)
    result = result.withColumn("place", F.expr(f"_place_offset + {POSITION}"))
    return result.drop(BLOCK, POSITION, _SUM_IN_BLOCK, "_place_offset", "_sum_offset")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return each group's first ``k`` rows, ranked in ``place``. Spark applies the limit before the shuffle."""
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    This is an aggregation, so each task shuffles only one row per key, and it also works on streaming DataFrames.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*map(quoted, (*order_by, *other_columns)))).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, "_latest.*")
        .select(*map(quoted, df.columns))
    )
