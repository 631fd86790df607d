"""Suffix array and longest common prefix (LCP) construction for integer sequences, using DataFrame operations.

Each input row is a position: ``at`` (unique, and consecutive within a sequence), its ``symbol``, and ``stop`` (the
exclusive end of the sequence, which also serves as its id). A task only needs to hold one sequence at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.operators.frames import union_all
from tasador.operators.joins import join_group_stats
from tasador.operators.ordering import rank_within_groups
from tasador.storage import checkpoint


def assign_ordered_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Assign order-preserving ids to distinct rows. Materialize the result before reading it more than once."""
    return df.orderBy(*df.columns).withColumn(id_col, F.monotonically_increasing_id())


def _rank_by_prefix_doubling(positions: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling (Manber and Myers 1993): ``ranks[k]`` orders them by their first 2**k symbols.

    Each pass ranks the distinct pairs of previous ranks, so even a very common prefix is a single row in the sort.
    A sequence is excluded from later passes once the ranks cover its full length.
    """
    sequence_window = Window.partitionBy("stop")
    size = F.count("*").over(sequence_window).alias("size")
    ranked = checkpoint(
        positions.select("at", "stop", size, F.array("symbol").alias("ranks"))
    )
    max_length = ranked.agg(F.max("size")).first()[0] or 0
    width = 1
    finished = []
    while width < max_length:
        finished.append(ranked.filter(F.col("size") <= width))
        rank = F.element_at("ranks", -1)
        pair_cols = {
            "head": rank,
            "tail": F.lead(rank, width, -1).over(sequence_window.orderBy("at")),
        }
        pairs = checkpoint(ranked.filter(F.col("size") > width).withColumns(pair_cols))
        pair_ranks = assign_ordered_ids(pairs.select(*pair_cols).distinct(), "rank")
        new_ranks = F.array_append("ranks", F.col("rank")).alias("ranks")
        ranked = join_group_stats(pairs, pair_ranks, list(pair_cols)).select(
            "at", "stop", "size", new_ranks
        )
        width = 2 * width
    return checkpoint(union_all([*finished, ranked]).drop("size"))


def _compute_lcp_bounds(suffixes: DataFrame) -> DataFrame:
    """Pair each suffix with its predecessor (``other``) and bound their LCP (``least``, ``most``) from their ranks."""
    predecessors = suffixes.selectExpr(
        "place + 1 AS place",
        "at AS other",
        "stop AS other_stop",
        "ranks AS other_ranks",
    )
    equal_levels = "coalesce(size(filter(zip_with(ranks, other_ranks, (own, other) -> own = other), same -> same)), 0)"
    width = f"shiftleft(1L, greatest({equal_levels}, 0))"
    lengths = "stop - at, other_stop - other"
    return suffixes.join(predecessors, "place", "left").selectExpr(
        "at",
        "stop",
        "place",
        "other",
        f"least({width} DIV 2, {lengths}) AS least",
        f"least({width} - 1, {lengths}) AS most",
    )


def build_suffix_array(positions: DataFrame) -> DataFrame:
    """Return, for each ``at``, its suffix's one-based sort rank (``place``) and its ``lcp`` with the previous suffix.

    If two adjacent suffixes are still adjacent after advancing both by one symbol, the LCP is reducible: it ends
    where that of the next pair does. Only the remaining pairs are compared symbol by symbol, for O(n log n)
    comparisons in total (Kärkkäinen et al. 2009).
    """
    reverse_window = Window.partitionBy("stop").orderBy(F.desc("at"))
    is_unresolved = F.col("least") < F.col("most")
    is_reducible = is_unresolved & F.lag("other").over(reverse_window).eqNullSafe(
        F.col("other") + 1
    )
    suffixes = rank_within_groups(
        _rank_by_prefix_doubling(positions), [], ["ranks", "at"]
    )
    pairs = checkpoint(
        _compute_lcp_bounds(suffixes).withColumn("inherits", is_reducible)
    )

    mismatches = (
        pairs.filter(is_unresolved & ~F.col("inherits"))
        .selectExpr("at", "other", "explode(sequence(least, most - 1)) AS offset")
        .join(
            positions.selectExpr("at AS own_at", "symbol AS own"),
            F.expr("own_at = at + offset"),
        )
        .join(
            positions.selectExpr("at AS their_at", "symbol AS theirs"),
            F.expr("their_at = other + offset"),
        )
        .filter("own != theirs")
        .groupBy("at")
        .agg(F.min("offset").alias("mismatch"))
    )
    known_end = F.when(~F.col("inherits"), F.col("at") + F.coalesce("mismatch", "most"))
    end = F.last(known_end, ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return checkpoint(
        pairs.join(mismatches, "at", "left").select(
            "at", "place", (end - F.col("at")).alias("lcp")
        )
    )
