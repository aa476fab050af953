"""Brute-force reference implementations using arbitrary-precision Python integers."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable

import regex

from twinsift.functions.coefficients import signed_coefficients, unsigned_coefficients

PRIME = 2**61 - 1
SIGNED_COEFFICIENTS = signed_coefficients(32)
UNSIGNED_COEFFICIENTS = unsigned_coefficients(32)


def alnum_tokens(text: str | None) -> list[str]:
    tokens = regex.findall(r"[\p{Alphabetic}0-9]+", text or "")
    has_leading_empty_token = not text or (tokens and not text.startswith(tokens[0]))
    return ["", *tokens] if has_leading_empty_token else tokens


def word_tokens(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]+", text or "")


def shingle_set(
    text: str | None, tokenize: Callable = alnum_tokens, size: int = 3
) -> frozenset:
    tokens = tokenize(text)
    return frozenset(map(" ".join, zip(*(tokens[offset:] for offset in range(size)))))


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def signed_values(
    hashes: Iterable[int], coefficients=SIGNED_COEFFICIENTS
) -> tuple[int, ...]:
    def permute_hash(h: int, a: int, b: int) -> int:
        wrapped = (h * a + b + 2**63) % 2**64 - 2**63
        return wrapped % (PRIME if wrapped >= 0 else -PRIME)

    return tuple(
        min((permute_hash(h, a, b) for h in hashes), default=-1) % 2**32
        for a, b in coefficients
    )


def unsigned_values(
    hashes: Iterable[int], coefficients=UNSIGNED_COEFFICIENTS
) -> tuple[int, ...]:
    return tuple(
        min(((h * a + b) % 2**64 % PRIME % 2**32 for h in hashes), default=2**32 - 1)
        for a, b in coefficients
    )


def signed_signature(
    text: str | None, coefficients=SIGNED_COEFFICIENTS
) -> tuple[int, ...]:
    digests = (hashlib.sha1(shingle.encode()).digest() for shingle in shingle_set(text))
    return signed_values(
        [int.from_bytes(d[:4], "big", signed=True) for d in digests], coefficients
    )


def unsigned_signature(text: str | None) -> tuple[int, ...]:
    digests = (
        hashlib.sha1(s.encode()).digest() for s in shingle_set(text, word_tokens, 2)
    )
    return unsigned_values([int.from_bytes(digest[:4], "little") for digest in digests])


def bucket_keys(signature: tuple[int, ...]) -> set[tuple]:
    return {(band, *signature[3 * band : 3 * band + 3]) for band in range(10)}


def build_adjacency(edges: Iterable[tuple]) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def shortest_paths_to_root(edges: Iterable[tuple]) -> dict[object, tuple]:
    """Map each non-isolated node to ``(root, hops, parent)`` using breadth-first search."""
    adjacency, paths = build_adjacency(edges), {}
    for root in sorted(adjacency):
        frontier, hops = ({} if root in paths else {root: None}), 0
        while frontier:
            paths.update(
                {node: (root, hops, parent) for node, parent in frontier.items()}
            )
            frontier_desc = sorted(frontier, reverse=True)
            frontier = {
                v: u for u in frontier_desc for v in adjacency[u] if v not in paths
            }
            hops += 1
    return paths


def components(edges: Iterable[tuple]) -> dict:
    return {node: root for node, (root, _, _) in shortest_paths_to_root(edges).items()}


def candidate_pairs(texts: dict, coefficients=SIGNED_COEFFICIENTS) -> set[tuple]:
    min_ids, pairs = {}, set()
    for doc_id in sorted(texts):
        keys = bucket_keys(signed_signature(texts[doc_id], coefficients))
        pairs |= {(min_ids.setdefault(key, doc_id), doc_id) for key in keys} - {
            (doc_id, doc_id)
        }
    return pairs


def labels(texts: dict, coefficients=SIGNED_COEFFICIENTS) -> dict:
    """Map each document id to its connected component under the signed MinHash profile."""
    roots = components(candidate_pairs(texts, coefficients))
    return {doc_id: roots.get(doc_id, doc_id) for doc_id in texts}


def alternating_star_log(edges: Iterable[tuple]) -> list[tuple]:
    """Return one log row per iteration of the alternating large-star/small-star algorithm."""
    current_edges, log = set(edges), []
    while not log or not log[-1][-1]:
        adjacency = build_adjacency(current_edges)
        large = {
            (v, min(u, *nbrs)) for u, nbrs in adjacency.items() for v in nbrs if v > u
        }
        min_neighbour = {u: min(nbrs) for u, nbrs in build_adjacency(large).items()}
        small = {
            (u if v == min_neighbour[u] else v, min_neighbour[u]) for u, v in large
        }
        added = len(large - current_edges), len(small - large)
        log.append(
            (len(log) + 1, len(large), added[0], len(small), added[1], added == (0, 0))
        )
        current_edges = small
    return log


def file_lines(files: Iterable[tuple[str, bytes]]) -> list[tuple[str, int, str]]:
    """Return ``(file_name, line_no, text)`` for each line of the uncompressed files, in order."""
    return [
        (name, line_no, line.decode("utf-8", "replace"))
        for name, content in sorted(files)
        if not name.startswith(("_", "."))
        for line_no, line in enumerate(
            content.removeprefix(b"\xef\xbb\xbf").splitlines(), start=1
        )
    ]
