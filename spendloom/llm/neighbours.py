"""Executor-side helpers for embedding deduplication: compare vectors within small groups.

A *link* is a pair whose cosine similarity meets the threshold. Vectors of different dimensions are
never compared.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spendloom.llm.batches import list_array, run_offsets, rebatch_by_group

PROPOSAL_SCHEMA = (
    "node BIGINT, other BIGINT, copies BIGINT, cosine DOUBLE, is_pinned BOOLEAN"
)

Batches = Iterator[pa.RecordBatch]


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each exactly so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = (np.sqrt(np.einsum("ij,ij->i", side, side)) for side in (left, right))
    return left @ right.T / np.outer(*norms)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vector indices and their :func:`to_scaled_matrix` for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, to_scaled_matrix(vectors.take(indices))


def compute_leaf_codes(
    vectors: pa.Array, sample: pa.Array, trees: range, depth: int
) -> pa.Array:
    """Return each vector's leaf in each random projection tree, encoded as one bit per level.

    Each hyperplane splits ``sample`` at its median, so leaves stay balanced even if all vectors
    point in a similar direction.
    """
    codes = np.zeros((len(vectors), len(trees)), np.int64)
    samples_by_dim = {
        matrix.shape[1]: _l2_normalize(matrix)
        for _, matrix in group_by_dimension(sample)
    }
    for indices, matrix in group_by_dimension(vectors):
        dim = matrix.shape[1]
        normals = np.random.default_rng(trees.start).standard_normal(
            (dim, len(trees) * depth)
        )
        medians = (
            np.median(samples_by_dim[dim] @ normals, axis=0)
            if dim in samples_by_dim
            else 0
        )
        split_bits = (_l2_normalize(matrix) @ normals > medians).reshape(
            len(matrix), len(trees), depth
        )
        codes[indices] = split_bits @ (1 << np.arange(depth))
    return list_array(codes.ravel(), np.arange(len(vectors) + 1) * len(trees))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def proposals(
    batches: Batches, threshold: float, nearest: int, max_links: int
) -> Batches:
    """Run the local join: compare the members of each ``group`` and yield candidate neighbours.

    Each member gets its ``nearest`` closest neighbours and up to ``max_links`` links, provided
    their similarity exceeds its ``floor``. A spanning forest of the group's links is also *pinned*,
    so truncating a neighbour list never loses connectivity that was already found.
    """
    for batch in rebatch_by_group(batches, "group", rows=8192):
        for indices, matrix in group_by_dimension(batch["vector"]):
            members = batch.drop_columns("vector").take(indices)
            floors = members["floor"].to_numpy()
            proposal_chunks = []
            for start, end in pairwise(run_offsets(members["group"].to_numpy())):
                similarities = cosine_similarities(matrix[start:end], matrix[start:end])
                np.fill_diagonal(similarities, -np.inf)
                is_link = similarities >= threshold
                k_per_row = np.clip(is_link.sum(axis=1), nearest, max_links)
                candidate_edges = _top_k_indices(
                    similarities, k_per_row, floors[start:end]
                )
                for is_pinned, (src, dst) in enumerate(
                    [candidate_edges, _spanning_forest(is_link)]
                ):
                    pinned_flags = np.full(len(src), is_pinned, bool)
                    proposal_chunks.append(
                        (src + start, dst + start, similarities[src, dst], pinned_flags)
                    )
            yield pa.record_batch(_build_proposal_columns(members, proposal_chunks))


def _build_proposal_columns(
    members: pa.RecordBatch | pa.Table, proposal_chunks: list[tuple]
) -> dict:
    """Build the proposal columns from edges whose endpoints are row indices into ``members``."""
    src, dst, cosine, is_pinned = map(np.concatenate, zip(*proposal_chunks))
    return {
        "node": members["node"].take(src),
        "other": members["node"].take(dst),
        "copies": members["copies"].take(dst),
        "cosine": cosine,
        "is_pinned": is_pinned,
    }


def _top_k_indices(
    similarities: np.ndarray, wanted: np.ndarray, floors: np.ndarray
) -> np.ndarray:
    """Return the row and column indices of each row's top ``wanted`` entries above its floor."""
    order = np.argsort(-similarities, axis=1)[:, : wanted.max()]
    rows, ranks = np.nonzero(np.arange(order.shape[1]) < wanted[:, None])
    pairs = np.stack([rows, order[rows, ranks]])
    return pairs[:, similarities[*pairs] > floors[rows]]


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return the (child, parent) edges of a BFS spanning forest over an adjacency matrix."""
    unvisited = adjacency.any(axis=1)
    edges = [np.empty((2, 0), np.int64)]
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        while len(frontier):
            unvisited[frontier] = False
            reached = adjacency[frontier] & unvisited
            children = np.flatnonzero(reached.any(axis=0))
            edges.append(
                np.stack([children, frontier[reached[:, children].argmax(axis=0)]])
            )
            frontier = children
    return np.concatenate(edges, axis=1)


def propose_tile_links(tile: pa.Table, threshold: float, max_links: int) -> pa.Table:
    """Compare a tile's query vectors (``asks``) with its other vectors and propose their links.

    A query not yet marked ``is_crowded`` gets up to ``max_links``: either all its links or enough
    to fill its neighbour list. A spanning forest of the cross-component links is also pinned.
    """
    tile = tile.sort_by([("asks", "descending")])
    n_queries = np.count_nonzero(tile["asks"].to_numpy())

    def pairwise_not_equal(column: str) -> np.ndarray:
        return np.not_equal.outer(*np.split(tile[column].to_numpy(), [n_queries]))

    similarities = cosine_similarities(
        *np.split(to_scaled_matrix(tile["vector"].combine_chunks()), [n_queries])
    )
    is_link = (similarities >= threshold) & pairwise_not_equal("node")
    has_capacity = ~tile["is_crowded"].to_numpy()[:n_queries, None]
    src, dst = np.nonzero(
        is_link & has_capacity & (is_link.cumsum(axis=1) <= max_links)
    )
    is_cross_component = np.zeros((len(tile), len(tile)), bool)
    is_cross_component[:n_queries, n_queries:] = is_link & pairwise_not_equal(
        "component"
    )
    candidate_edges = np.stack([src, dst + n_queries])
    proposal_chunks = []
    for is_pinned, edges in enumerate(
        [candidate_edges, _spanning_forest(is_cross_component | is_cross_component.T)]
    ):
        cosine = similarities[edges.min(axis=0), edges.max(axis=0) - n_queries]
        proposal_chunks.append((*edges, cosine, np.full(len(cosine), is_pinned, bool)))
    return pa.table(_build_proposal_columns(tile, proposal_chunks))


def count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """For each query vector (``asks``) in a tile, sum ``copies`` over its linked non-query vectors."""
    is_query = tile["asks"].to_numpy()
    queries = tile.filter(is_query)
    candidates = tile.filter(~is_query)
    counts = np.zeros(len(queries), np.int64)
    if len(queries) and len(candidates):
        left, right = (
            to_scaled_matrix(side["vector"].combine_chunks())
            for side in (queries, candidates)
        )
        is_different_node = (
            queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
        )
        counts = (
            is_different_node & (cosine_similarities(left, right) >= threshold)
        ) @ candidates["copies"].to_numpy()
    return pa.table({"node": queries["node"], "copies": counts})


def true_links(batches: Batches, sample: pa.RecordBatch, threshold: float) -> Batches:
    """Count by brute force the vectors in one partition that link to each sampled ``node``."""
    queries_by_dim = {
        matrix.shape[1]: (indices, matrix)
        for indices, matrix in group_by_dimension(sample["vector"])
    }
    nodes = sample["node"].to_numpy()
    counts = np.zeros(len(sample), np.int64)
    chunks = (
        batch[start : start + 2048]
        for batch in batches
        for start in range(0, len(batch), 2048)
    )
    for chunk in chunks:
        for indices, matrix in group_by_dimension(chunk["vector"]):
            if matrix.shape[1] in queries_by_dim:
                query_indices, query_matrix = queries_by_dim[matrix.shape[1]]
                is_different_node = (
                    nodes[query_indices, None] != chunk["node"].to_numpy()[indices]
                )
                counts[query_indices] += (
                    is_different_node
                    & (cosine_similarities(query_matrix, matrix) >= threshold)
                ).sum(axis=1)
    yield pa.record_batch({"node": nodes, "true_links": counts}).filter(counts > 0)
