"""Word segmentation lattices over a fixed subword vocabulary, scored with the forward algorithm."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from liftline.llm.arrays import lengths_to_offsets

# Probabilities are scaled by BYTE_SCALE per byte. For words of at most MAX_WORD_BYTES and probabilities of at least
# MIN_PROBABILITY, this keeps every sum within the range of a double, so log-space arithmetic is not needed.
MAX_WORD_BYTES = 48
BYTE_SCALE = 1e4
MIN_PROBABILITY = 1e-10


def read_pieces(path: str) -> list[bytes]:
    """Read a public byte-level vocabulary from a rank file, with one base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]


class PieceTrie:
    """A trie over the vocabulary, extended with all single bytes so that every word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([value]) for value in range(256))}
        )
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(1, len(piece) + 1)
            }
        )
        node_ids = {b"": -1} | {
            prefix: node_id for node_id, prefix in enumerate(prefixes)
        }
        self.branches = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self.scales = BYTE_SCALE ** np.minimum(
            list(map(len, self.pieces)), MAX_WORD_BYTES
        )


class Lattice:
    """A segmentation lattice with a node before each byte and after each word, and an edge for each matching piece.

    Edges are grouped by their offset within the word and their length, so each step is vectorised across all words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(b"\0".join([*words.to_pylist(), b""]), np.uint8)
        self.firsts = lengths_to_offsets(lengths + 1)[:-1]
        self.scales = trie.scales
        self.lasts = self.firsts + lengths
        self.n_points = len(data)
        self.edges = []
        for offset in range(lengths.max(initial=0)):
            starts = self.firsts[lengths > offset] + offset
            word_ends = self.lasts[lengths > offset]
            nodes, depth = np.full(len(starts), -1), 0
            while len(starts):
                nodes = trie.branches.get_indexer(nodes * 256 + data[starts + depth])
                depth = depth + 1
                matches = np.flatnonzero((nodes >= 0) & (trie.piece_at[nodes] >= 0))
                self.edges.append(
                    (
                        starts[matches],
                        starts[matches] + depth,
                        trie.piece_at[nodes[matches]],
                    )
                )
                active = np.flatnonzero((nodes >= 0) & (starts + depth < word_ends))
                starts = starts[active]
                word_ends = word_ends[active]
                nodes = nodes[active]

    def _weights(self, probabilities: np.ndarray) -> np.ndarray:
        return (np.maximum(probabilities, MIN_PROBABILITY).T * self.scales).T.copy()

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros((self.n_points, *weights.shape[1:]))
        forward[self.firsts] = 1
        for starts, ends, piece_ids in self.edges:
            forward[ends] += forward.take(starts, axis=0) * weights.take(
                piece_ids, axis=0
            )
        return forward

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return (word, model) log-likelihoods, marginalised over segmentations, from (piece, model) probabilities."""
        scaled = self._forward(self._weights(probabilities))[self.lasts]
        return np.log(scaled) - (self.lasts - self.firsts)[:, None] * np.log(BYTE_SCALE)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations under one model, using forward-backward."""
        weights = self._weights(probabilities)
        forward = self._forward(weights)
        backward = np.zeros(self.n_points)
        counts = np.zeros(len(weights))
        backward[self.lasts] = word_counts / forward[self.lasts]
        for starts, ends, piece_ids in reversed(self.edges):
            edge_backward = weights[piece_ids] * backward[ends]
            backward[starts] += edge_backward
            np.add.at(counts, piece_ids, forward[starts] * edge_backward)
        return counts
