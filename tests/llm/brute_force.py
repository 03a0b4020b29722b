"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def reference_document_dedup(texts: dict[int, str | None]) -> list[tuple]:
    """Return (ID, shingle count, component, kept) by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def reference_substring_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and remaining bytes by tracking every window seen."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def reference_vector_dedup(vectors: Sequence, threshold: float = 0.95) -> list[tuple]:
    """Return (index, degree, component, kept) from the full cosine similarity matrix."""
    matrix = np.array(vectors, float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (matrix @ matrix.T >= threshold) & ~np.eye(len(matrix), dtype=bool)
    components = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), components[node], components[node] == node)
        for node in components
    ]
