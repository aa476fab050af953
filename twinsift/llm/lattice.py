"""Batched subword lattices that sum over all segmentations using the forward algorithm."""

from __future__ import annotations

import base64
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.llm.blocks import lengths_to_offsets, run_starts

# End-of-word sentinel that never occurs in a piece. Including it, symbols need nine bits.
_STOP = 256
_SYMBOL_BITS = 9


class SubwordVocabulary:
    """A fixed byte-level vocabulary. Includes every single byte, so it can encode any text."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.spellings = sorted(
            {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        )
        prefixes = {
            piece[:end] for piece in self.spellings for end in range(len(piece) + 1)
        }
        # Assign trie node IDs by prefix length, then value, so the transition keys are sorted.
        node_ids = {
            prefix: n for n, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        self._steps = np.array(
            [node_ids[p[:-1]] << _SYMBOL_BITS | p[-1] for p in node_ids if p]
        )
        self._piece_at = np.full(len(node_ids), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.spellings]] = range(len(self))

    def __len__(self) -> int:
        return len(self.spellings)

    @classmethod
    def load(cls, path: str) -> SubwordVocabulary:
        """Load a vocabulary from a tiktoken rank file, ignoring the ranks."""
        return cls(map(base64.b64decode, Path(path).read_bytes().split()[::2]))

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start, end and piece ID. ``symbols`` must end with ``_STOP``."""
        starts = np.flatnonzero(symbols != _STOP).astype(np.int32)
        node_ids = symbols[starts].astype(np.int64) + 1
        matches = []
        while len(starts) or not matches:
            piece_ids, ends = self._piece_at[node_ids], starts + len(matches) + 1
            matches.append(
                [column[piece_ids >= 0] for column in (starts, ends, piece_ids)]
            )
            transitions = node_ids << _SYMBOL_BITS | symbols[ends]
            indices = np.searchsorted(self._steps[:-1], transitions)
            has_transition = self._steps[indices] == transitions
            starts, node_ids = starts[has_transition], indices[has_transition] + 1
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice with a node per byte boundary and an edge per matching piece.

    ``log_probs`` always has shape ``(n_pieces, n_models)``. Computation is vectorised across words
    and advances one byte per step.
    """

    def __init__(self, words: pa.Array, vocabulary: SubwordVocabulary) -> None:
        n_nodes = pc.binary_length(words).to_numpy() + 1
        offsets = lengths_to_offsets(n_nodes)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._n_nodes = offsets[-1]
        content = b"".join(words.cast(pa.binary()).to_numpy(zero_copy_only=False))
        byte_values = np.frombuffer(content, np.uint8).astype(np.int16)
        symbols = np.insert(byte_values, np.cumsum(n_nodes - 1), _STOP)
        self._starts, self._ends, self._pieces = vocabulary.find(symbols)
        self._words = np.repeat(np.arange(len(words), dtype=np.int32), n_nodes)[
            self._starts
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log likelihood per word and model, marginalised over all segmentations."""
        return self._path_sums(log_probs, self._firsts, self._starts, self._ends)[
            self._lasts
        ]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return expected piece counts under a single model, weighting words by ``weights``."""
        forward = self._path_sums(log_probs, self._firsts, self._starts, self._ends)[
            :, 0
        ]
        backward = self._path_sums(log_probs, self._lasts, self._ends, self._starts)[
            :, 0
        ]
        edge_scores = (
            forward[self._starts] + log_probs[self._pieces, 0] + backward[self._ends]
        )
        posteriors = np.exp(edge_scores - forward[self._lasts][self._words])
        return np.bincount(
            self._pieces, posteriors * weights[self._words], len(log_probs)
        )

    def _path_sums(
        self,
        log_probs: np.ndarray,
        origins: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over all directed paths from its word's origin."""
        sums = np.zeros((self._n_nodes, log_probs.shape[1]))
        distances = np.abs(dst - origins[self._words])
        order = np.argsort(distances << 32 | dst)
        src = src[order]
        dst = dst[order]
        pieces = self._pieces[order]
        for start, end in pairwise(
            [*run_starts(distances[order]).tolist(), len(order)]
        ):
            scores = sums.take(src[start:end], axis=0) + log_probs.take(
                pieces[start:end], axis=0
            )
            group_starts = run_starts(dst[start:end])
            sums[dst[start + group_starts]] = np.logaddexp.reduceat(
                scores, group_starts
            )
        return sums
