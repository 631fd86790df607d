"""Per-shard BK-trees for Hamming distance search over 64-bit fingerprints (Burkhard and Keller 1973).

A tree is stored as two arrays. ``nodes`` holds distinct fingerprints, root first. ``edges`` encodes each node's
incoming edge as ``parent_index * FAN_OUT + distance_to_parent``. Siblings never share a distance to their parent.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 65


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_tree(nodes: np.ndarray) -> np.ndarray:
    """Return the edges of the BK-tree built by inserting ``nodes`` in order. Insertion is vectorised per level."""
    edges = np.full(len(nodes), -1, np.int64)
    pending = np.arange(1, len(nodes))
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        candidate_edges = parents * FAN_OUT + _hamming_distances(
            nodes[pending], nodes[parents]
        )
        unique_edges, first_indices, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = unique_edges
        pending = np.delete(pending, first_indices)
        parents = np.delete(children[inverse], first_indices)
    return edges


def search(
    nodes: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, node) fingerprint pairs within Hamming distance ``radius``, as two parallel arrays.

    At a node with distance d, the triangle inequality prunes all edges outside [d - radius, d + radius].
    """
    children = np.argsort(edges)
    sorted_edges = edges[children]
    frontier = np.zeros(len(queries), np.int64)
    matches = [(queries[:0], nodes[:0])]
    while len(queries):
        distances = _hamming_distances(queries, nodes[frontier])
        is_match = distances <= radius
        matches.append((queries[is_match], nodes[frontier[is_match]]))
        starts = np.searchsorted(
            sorted_edges, frontier * FAN_OUT + np.maximum(distances - radius, 1)
        )
        counts = (
            np.searchsorted(
                sorted_edges,
                frontier * FAN_OUT + np.minimum(distances + radius, 64),
                "right",
            )
            - starts
        )
        frontier = children[
            np.repeat(starts - np.cumsum(counts) + counts, counts)
            + np.arange(counts.sum())
        ]
        queries = np.repeat(queries, counts)
    matched_queries, matched_nodes = map(np.concatenate, zip(*matches))
    return matched_queries, matched_nodes
