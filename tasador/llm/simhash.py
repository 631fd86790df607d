"""Near-duplicate detection with SimHash (Charikar 2002; Manku et al. 2007) and sharded BK-trees.

Fingerprints are deduplicated first, so a group of exact duplicates becomes one node. Fingerprints within Hamming
distance r match in at least one of any r + 1 disjoint bit blocks. Those that match in a block go to the same shard,
so each fingerprint is looked up in only a few trees. Linked fingerprints are then grouped into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tasador.llm import bktree, corpus
from tasador.llm.components import find_local_components, find_connected_components
from tasador.llm.corpus import DOC_KEY, materialize, text_or_empty
from tasador.operators.frames import union_all
from tasador.operators.joins import Lookup, fits_broadcast, join_group_stats

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 256


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Text shorter than a shingle is treated as one shingle, and
    text with no words gives zero.
    """

    def fingerprint_batch(texts):
        fingerprint_bytes = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(fingerprint_bytes, "<i8"))

    return F.arrow_udf(fingerprint_batch, "long")(text)


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``n_blocks`` blocks and return ``mask`` plus each, as signed int64s."""
    unset_bits = [
        1 << bit if bit < 63 else -(2**63) for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _assign_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return (``shard``, ``fingerprint``) rows such that any two fingerprints within ``radius`` share a shard.

    A bucket holds the fingerprints that are equal under a mask. Buckets larger than ``shard_size`` are split
    recursively on their remaining bits. This preserves every link, and terminates because distinct fingerprints
    differ in at least one bit.
    """
    rows, masks, assigned_dfs, n_assigned = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        {0},
        [],
        0,
    )
    while masks:
        child_masks = {mask: _extend_mask(mask, radius + 1) for mask in masks}
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{child}L' for child in child_masks[mask])})"
            for mask in child_masks
        )
        rows = rows.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
        )
        rows = (rows.distinct() if assigned_dfs else rows).withColumn(
            "bits", F.expr("fingerprint & mask")
        )
        bucket_sizes = Lookup.of(
            rows.groupBy("mask", "bits").count().filter("count > 1"), ["mask", "bits"]
        )
        rows = materialize(bucket_sizes.attach(rows).filter("count > 1"))
        fits_shard = F.col("count") <= shard_size
        assigned_dfs.append(rows.filter(fits_shard))
        n_newly_assigned, oversized_masks = bucket_sizes.table.select(
            F.sum(F.when(fits_shard, F.col("count"))),
            F.collect_set(F.when(~fits_shard, F.col("mask"))),
        ).first()
        rows, masks, n_assigned = (
            rows.filter(~fits_shard),
            set(oversized_masks),
            n_assigned + (n_newly_assigned or 0),
        )
    shard = F.pmod(
        F.xxhash64("mask", "bits"), F.lit(max(1, math.ceil(n_assigned / shard_size)))
    )
    return union_all(assigned_dfs).select(shard.alias("shard"), "fingerprint")


def _build_bk_trees(nodes):
    return pa.array(
        [bktree.build_tree(shard_nodes.values.to_numpy()) for shard_nodes in nodes],
        pa.list_(pa.int64()),
    )


def _group_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("shard", use_threads=False)
            .aggregate([("fingerprint", "list")])
        )
        yield from grouped.select(["shard", "fingerprint_list"]).rename_columns(
            ["shard", "probes"]
        ).to_batches()


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search the BK-trees and yield enough links to connect the matches, without emitting every matching pair."""
    for batch in batches:
        highs, lows = [], []
        for row in zip(batch["nodes"], batch["edges"], batch["probes"]):
            nodes, edges, probes = (cell.values.to_numpy() for cell in row)
            high = low = nodes[:0]
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                matched_probes, matched_nodes = bktree.search(
                    nodes, edges, probes[start : start + _PROBE_BATCH_SIZE], radius
                )
                high, low = find_local_components(
                    np.concatenate([high, matched_probes]),
                    np.concatenate([low, matched_nodes]),
                )
            highs.append(high)
            lows.append(low)
        yield pa.record_batch(
            {"high": np.concatenate(highs), "low": np.concatenate(lows)}
        )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 2, shard_size: int = 1024
) -> DataFrame:
    """Return links (``high``, ``low``) connecting all distinct ``fingerprint`` values within ``radius`` bits.

    If their measured size allows, the trees are broadcast to avoid shuffling the probes. Otherwise each tree is
    probed locally with its own nodes. ``shard_size`` limits the bucket size and does not affect the result.
    """
    if not 0 <= radius < 16 or shard_size < 2**radius:
        raise ValueError(
            "The radius must lie between 0 and 15 bits, and a shard must hold 2**radius fingerprints."
        )
    shard_members = _assign_shards(
        fingerprints.select("fingerprint"), radius, shard_size
    )
    trees = shard_members.groupBy("shard").agg(
        F.sort_array(F.collect_set("fingerprint")).alias("nodes")
    )
    trees = materialize(
        trees.withColumn("edges", F.arrow_udf(_build_bk_trees, "array<long>")("nodes"))
    )
    if fits_broadcast(trees):
        search_inputs = shard_members.mapInArrow(
            _group_probes, "shard long, probes array<long>"
        ).join(F.broadcast(trees), "shard")
    else:
        search_inputs = trees.withColumn("probes", F.col("nodes"))
    return search_inputs.mapInArrow(
        partial(_search_trees, radius=radius), "high long, low long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 1024
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns, for each input row: ``doc_id``, the ``DOC_KEY`` columns, ``fingerprint``, ``component_id`` (the group's
    smallest id), ``group_size`` (its row count) and ``is_first`` (whether this is its earliest document).

    Null, empty and blank texts have fingerprint zero and are linked like any other. Long text is never truncated.
    Rows with a null id are ordered last, and a group of only such rows has a null ``component_id``. Duplicate rows
    get identical results, other columns are ignored, and empty input gives empty output.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    rows = materialize(
        docs.select(corpus.doc_id(), *corpus.key_columns(), fingerprint_col)
    )
    doc_key = F.struct(*DOC_KEY, "doc_id")
    fingerprint_stats = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), F.count("*").alias("size")
        )
    )

    roots = find_connected_components(
        link_fingerprints(fingerprint_stats, radius, shard_size)
    ).selectExpr("high AS fingerprint", "low AS root")
    fingerprint_stats = join_group_stats(
        fingerprint_stats, roots, ["fingerprint"]
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    group_stats = (
        fingerprint_stats.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        .filter("size > 1")
    )
    groups_by_fingerprint = (
        join_group_stats(
            fingerprint_stats.select("fingerprint", "root"), group_stats, ["root"]
        )
        .filter("size > 1")
        .drop("root")
    )
    first_doc_key = F.coalesce("first", doc_key)
    return join_group_stats(rows, groups_by_fingerprint, ["fingerprint"]).select(
        "doc_id",
        *DOC_KEY,
        "fingerprint",
        first_doc_key["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        first_doc_key.eqNullSafe(doc_key).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group: its earliest document, with all original columns.

    Ties between rows with the same id and text are broken by keeping the row whose JSON representation sorts first.
    """
    duplicates = find_near_duplicates(docs, **kwargs).filter("group_size > 1")
    decisions = duplicates.groupBy(*DOC_KEY).agg(
        F.bool_or("is_first").alias("stays"), F.count("*").alias("rows")
    )
    rows, decision = corpus.join_doc_results(
        docs, decisions.filter("NOT stays OR rows > 1")
    )
    original_row = F.struct(*corpus.original_columns(docs))
    deduplicated_ties = (
        rows.filter(decision["stays"])
        .groupBy(decision)
        .agg(F.min_by(original_row, F.to_json(original_row)).alias("row"))
    )
    return (
        rows.filter(decision.isNull())
        .select(corpus.original_columns(docs))
        .union(deduplicated_ties.select("row.*"))
    )
