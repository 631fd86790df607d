"""A Merkle manifest of a corpus: one root hash for all rows, and a witness (inclusion proof) for each row.

Each source has a tree over its rows, and the sources' subroots form a top-level tree. Every tree is partitioned into
aligned blocks, each a whole subtree. A task appends its block's leaves incrementally: a subtree starts with its left
siblings, and each sibling completed later is added to its witness. Block roots are then appended in the same way,
tier by tier, so a source of any size is distributed across the cluster. The bottom-up pass moves only digests. In the
top-down pass each block receives just the witness of its root, so per-row witnesses are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.llm import corpus
from tasador.llm.corpus import materialize
from tasador.operators.ordering import rank_within_groups

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_WITNESS_SCHEMA = "array<struct<left: string, right: string>>"
_WITNESS_ARROW_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_NODE_COLUMNS = ("tree", "position", "width", "digest")

WitnessStep = dict[str, str]


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS, **overrides: Column) -> Column:
    """Return the SHA-256 of a row's fields, each serialised as ``-`` if null and as ``<bytes>:<value>`` otherwise.

    Keyword arguments override the value of the field with the same name.
    """

    def serialise_field(name: str) -> Column:
        value = overrides.get(name, F.col(quoted(name))).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return F.sha2(F.concat(*map(serialise_field, fields)), 256)


class _Subtree(NamedTuple):
    """A complete subtree whose parent is not yet hashed, with its siblings so far and the witnesses of its leaves."""

    digest: str
    siblings: WitnessStep
    witnesses: list[list[WitnessStep]]


class _IncrementalTreeBuilder:
    """Builds a fixed-height tree from left to right, holding fewer than ``arity`` pending subtrees per level."""

    def __init__(self, arity: int, height: int):
        self.arity = arity
        self.open: list[list[_Subtree]] = [[] for _ in range(height + 1)]

    def append(
        self, digest: str, witnesses: list[list[WitnessStep]], level: int = 0
    ) -> None:
        pending = self.open[level]
        for sibling in pending:
            sibling.siblings["right"] += digest
        pending.append(
            _Subtree(
                digest,
                {"left": "".join(sibling.digest for sibling in pending), "right": ""},
                witnesses,
            )
        )
        if len(pending) == self.arity:
            self._close(level)

    def _close(self, level: int) -> None:
        children, self.open[level] = self.open[level], []
        for subtree in children:
            for witness in subtree.witnesses:
                witness.append(subtree.siblings)
        parent_digest = hashlib.sha256(
            "".join(subtree.digest for subtree in children).encode()
        ).hexdigest()
        self.append(
            parent_digest,
            [witness for subtree in children for witness in subtree.witnesses],
            level + 1,
        )

    def sealed(self) -> _Subtree:
        """Hash any incomplete sibling groups at the right edge and return the root."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._close(level)
        return self.open[-1][0]


@dataclass(frozen=True)
class _BlockLayout:
    """Defines how trees are partitioned into blocks and how a task processes the nodes of one block."""

    arity: int
    height: int

    @property
    def size(self) -> int:
        return self.arity**self.height

    def _grown(self, nodes: pa.Table, with_witnesses: bool) -> _Subtree:
        # A partial last block is still built to the full height, unless it is the only block in its tree.
        width = min(nodes["width"][0].as_py(), self.size)
        builder = _IncrementalTreeBuilder(
            self.arity,
            next(height for height in count() if self.arity**height >= width),
        )
        for digest in nodes["digest"].to_pylist():
            builder.append(digest, [[]] if with_witnesses else [])
        return builder.sealed()

    def root(self, nodes: pa.Table) -> pa.Table:
        """Return the block's root as a single node of the next tier."""
        nodes = nodes.sort_by("position")
        start, width = (nodes[name][0].as_py() for name in ("position", "width"))
        digest = self._grown(nodes, with_witnesses=False).digest
        return pa.table(
            [
                nodes["tree"][:1],
                [start // self.size],
                [-(-width // self.size)],
                [digest],
            ],
            list(_NODE_COLUMNS),
        )

    def witnessed(self, nodes: pa.Table, block_root: pa.Table) -> pa.Table:
        """Return the block's nodes, each with its in-block witness followed by the witness of the block's root."""
        nodes, root_witness = (
            nodes.sort_by("position").drop_columns("block"),
            block_root["witness"][0].as_py(),
        )
        witnesses = [
            witness + root_witness
            for witness in self._grown(nodes, with_witnesses=True).witnesses
        ]
        nodes = nodes.append_column("witness", pa.array(witnesses, _WITNESS_ARROW_TYPE))
        return nodes.append_column(
            "roots", block_root["roots"].take([0] * nodes.num_rows)
        )


def _add_witnesses(
    nodes: DataFrame,
    max_width: int,
    layout: _BlockLayout,
    annotate_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``witness`` and ``roots`` columns to tree nodes. ``annotate_roots`` adds them to the roots of the trees."""
    block = F.expr(f"position DIV {layout.size} AS block")
    by_block = nodes.select(*_NODE_COLUMNS, block).groupBy("tree", "block")
    tier = materialize(
        by_block.applyInArrow(
            lambda group: layout.root(group),
            nodes.select(*_NODE_COLUMNS).schema.toNullable(),
        )
    )
    tier = (
        annotate_roots(tier)
        if max_width <= layout.size
        else _add_witnesses(tier, -(-max_width // layout.size), layout, annotate_roots)
    )
    schema = f"{nodes.schema.toNullable().toDDL()}, witness {_WITNESS_SCHEMA}, roots array<string>"
    cogrouped = (
        nodes.select("*", block)
        .groupBy("tree", "block")
        .cogroup(tier.groupBy("tree", "position"))
    )
    return cogrouped.applyInArrow(
        lambda group, root: layout.witnessed(group, root), schema
    )


def _trees(
    leaves: DataFrame,
    order_by: Sequence[Column],
    layout: _BlockLayout,
    annotate_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rank the leaves of each ``tree`` in the given order and add their witnesses."""
    ranked = rank_within_groups(leaves, ["tree"], order_by)
    nodes = ranked.select(
        *leaves.columns,
        F.expr("place - 1 AS position"),
        F.col("group_size").alias("width"),
    )
    return _add_witnesses(
        nodes, nodes.agg(F.max("width")).first()[0] or 0, layout, annotate_roots
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    arity: int = 3,
    block_height: int = 6,
    extra_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf`` hash, source ``subroot``, corpus ``root`` and ``witness``.

    Each source's leaves are sorted by ascending id. Until one node remains, each group of ``arity`` consecutive
    nodes (the last may be smaller) is replaced by the SHA-256 of their concatenated hex digests. The subroots, in the
    byte order of their sources, are combined into the root in the same way. A witness lists the ``left`` and
    ``right`` siblings along the path from leaf to root.

    Null and empty fields hash differently, and long texts are not truncated. The null source sorts first and null
    ids sort last. Rows with the same id are ordered by leaf hash, and each duplicate row gets its own leaf. Empty
    input returns an empty DataFrame. Other columns are ignored regardless of name, but the expressions in
    ``extra_cols`` are passed through under their keys. ``block_height`` affects task size only, never the result.
    """
    if arity < 2 or block_height < 1:
        raise ValueError(
            "A manifest needs an arity of 2 or more and blocks of height 1 or more."
        )
    layout, extra_cols = _BlockLayout(arity, block_height), extra_cols or {}

    def annotate_root(root: DataFrame) -> DataFrame:
        return root.withColumns(
            {"witness": F.array().cast(_WITNESS_SCHEMA), "roots": F.array("digest")}
        )

    def annotate_subroots(subroots: DataFrame) -> DataFrame:
        leaves = subroots.selectExpr("'' AS tree", "tree AS source", "digest")
        return _trees(
            leaves, [F.asc_nulls_first("source")], layout, annotate_root
        ).selectExpr(
            "source AS tree",
            "0L AS position",
            "witness",
            "array_prepend(roots, digest) AS roots",
        )

    row = F.struct(
        corpus.doc_id(), *(value.alias(name) for name, value in extra_cols.items())
    ).alias("row")
    leaves = materialize(
        docs.select(
            F.col("source").cast("string").alias("tree"),
            leaf_hash(fields).alias("digest"),
            row,
        )
    )
    return _trees(
        leaves,
        [F.asc_nulls_last("row.doc_id"), F.asc("digest")],
        layout,
        annotate_subroots,
    ).selectExpr(
        "row.doc_id",
        "tree AS source",
        "digest AS leaf",
        "roots[0] AS subroot",
        "roots[1] AS root",
        "witness",
        *(f"row.{quoted(name)}" for name in extra_cols),
    )


def verify_witnesses(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Recompute the root from a claimed ``leaf`` hash and each row's ``witness``, without needing any other row.

    Adds ``folded_root`` (the recomputed root) and ``verified`` (whether it equals the row's ``root``). A null leaf
    always fails verification.
    """
    computed_root = F.aggregate(
        "witness",
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", F.expr("(folded_root = root) IS TRUE")
    )


def witness_digest(witness: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a witness, concatenated level by level from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )
