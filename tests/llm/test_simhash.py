from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasador.llm import bktree, simhash
from tasador.llm.components import find_local_components, find_connected_components
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, make_edge_case_texts


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-300, 300), min_size=1, unique=True),
    st.sets(st.integers(-300, 300)),
    st.integers(0, 4),
)
def test_bktree_search_returns_exactly_the_nodes_within_radius(nodes, probes, radius):
    node_array = np.array(nodes, np.int64)
    matches = bktree.search(
        node_array,
        bktree.build_tree(node_array),
        np.array(list(probes), np.int64),
        radius,
    )
    assert sorted(zip(*matches)) == sorted(
        (a, b) for a in probes for b in nodes if hamming_distance(a, b) <= radius
    )


def test_connected_components_of_long_chain_and_star_graph(table):
    chain = random.Random(6).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(100, 160)
    ]
    expected = [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in (*range(101, 160), 500)
    ]
    assert sorted(zip(*find_local_components(*np.array(edges).T))) == expected
    assert_rows_equal(
        find_connected_components(table("high long, low long", *edges, *edges[:5])),
        expected,
    )


@pytest.mark.parametrize(("shard_size", "broadcast"), [(60, True), (1024, False)])
def test_preserves_connectivity_with_skewed_buckets_or_trees_too_large_to_broadcast(
    table, monkeypatch, shard_size, broadcast
):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    clustered = {
        centre ^ sum(1 << bit for bit in rng.sample(range(24, 64), rng.randint(3, 4)))
        for _ in range(600)
    }
    outliers = {rng.getrandbits(64) for _ in range(100)}
    fingerprints = {
        to_signed_int64(value)
        for value in clustered
        | outliers
        | {value ^ (1 << 63 | 1) for value in list(outliers)[:9]}
    }
    monkeypatch.setattr(simhash, "fits_broadcast", lambda _: broadcast)
    edges = simhash.link_fingerprints(
        table("fingerprint long", *fingerprints), 2, shard_size
    ).collect()
    expected = brute_force.connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= 2
    )
    assert dict(zip(*find_local_components(*np.array(edges).T))) == {
        node: root for node, root in expected.items() if node != root
    }


def test_edge_case_rows(odd):
    texts, rows = make_edge_case_texts()
    fingerprints = {
        text_id: brute_force.fingerprint(text) for text_id, text in texts.items()
    }
    components = brute_force.connected_components(
        texts, lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    )
    doc_ids = {text_id: doc_id for doc_id, text_id in rows}
    group_sizes = Counter(components[text_id] for _, text_id in rows)
    expected = [
        (
            doc_id,
            to_signed_int64(fingerprints[text_id]),
            doc_ids[components[text_id]],
            group_sizes[components[text_id]],
            components[text_id] == text_id,
        )
        for doc_id, text_id in rows
    ]
    result_df = simhash.find_near_duplicates(odd).select(
        "doc_id", "fingerprint", "component_id", "group_size", "is_first"
    )
    assert_rows_equal(result_df, expected)


def test_empty_input(documents):
    assert simhash.find_near_duplicates(documents({})).isEmpty()


@pytest.mark.parametrize("order", [1, -1])
def test_tie_break_on_equal_id_and_text_is_independent_of_row_order(table, order):
    rows = [(1, "one text", "a"), (1, "one text", "b"), (2, "one text", "")][::order]
    deduplicated_df = simhash.drop_near_duplicates(
        table("doc_id int, text string, source string", *rows)
    )
    assert_rows_equal(deduplicated_df, [(1, "one text", "a")])
