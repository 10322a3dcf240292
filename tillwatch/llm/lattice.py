"""Vectorised forward-backward algorithm over all subword segmentations of a batch of words (Kudo, 2018).

Words are prefixed with a space and concatenated as UTF-8. Every occurrence of a piece is an edge between two
byte positions. The lattice splits into independent segments wherever a pair of adjacent bytes appears in no
piece, and the forward and backward passes process all segments at once.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillwatch.batches import slice_by_size
from tillwatch.llm.texts import to_raw_bytes

SPACE = ord(" ")
BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class UnigramModel:
    """Subword pieces, including all single bytes, and their probabilities, plus a final end-of-text probability."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> "UnigramModel":
        """Build a model by normalising the weights. Missing single bytes and end-of-text get the minimum weight."""
        min_weight = min(weights.values())
        subword_weights = {
            piece: weight for piece, weight in weights.items() if SPACE not in piece[1:]
        }
        weights = {bytes([byte]): min_weight for byte in range(256)} | subword_weights
        unnormalised = np.array([*weights.values(), min_weight], float)
        return cls(list(weights), unnormalised / unnormalised.sum())

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> "UnigramModel":
        """Load the pieces and scores from a serialised SentencePiece model.

        Unigram scores are log probabilities. BPE scores are negated ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_proto=model_proto)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        scores_are_ranks = (scores == scores.round()).all()
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if scores_are_ranks
            else np.exp(scores)
        )
        return cls.from_weights(
            {
                model.id_to_piece(i).replace("▁", " ").encode(): w
                for i, w in zip(ids, weights)
            }
        )

    @property
    def log_end(self) -> float:
        """The natural log of the end-of-text probability."""
        return float(np.log(self.probabilities[-1]))

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all segmentations."""
        log_probs = np.zeros(len(words))
        for lattice, word_ids in self._lattices(words):
            np.add.at(log_probs, word_ids, lattice.forward()[lattice.exits])
        return log_probs

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by its frequency in ``counts``."""
        expected = np.zeros(len(self.probabilities))
        for lattice, word_ids in self._lattices(words):
            alpha = lattice.forward()
            beta = lattice.backward()
            log_posterior = (
                alpha[lattice.start]
                + lattice.weight
                + beta[lattice.end]
                - alpha[lattice.exits][lattice.segment]
            )
            expected += np.bincount(
                lattice.piece,
                np.exp(log_posterior) * counts[word_ids][lattice.segment],
                len(expected),
            )
        return expected

    @cached_property
    def _trie(self) -> "_Trie":
        return _Trie(self.pieces)

    def _lattices(self, words: pa.Array) -> Iterator[tuple["_Lattice", np.ndarray]]:
        """Yield lattices of bounded size, each with the word index of every segment."""
        offsets, word_bytes = to_raw_bytes(words)
        data = np.insert(word_bytes, offsets, SPACE)
        log_probs = np.log(self.probabilities)
        bounds = np.flatnonzero(
            np.insert(~self._trie.joins[data[:-1], data[1:]], 0, True)
        )
        word_ids = np.cumsum(data[bounds[:-1]] == SPACE) - 1
        lengths = np.diff(bounds)
        for block in slice_by_size(lengths, BLOCK_BYTES):
            start, end, piece = self._trie.occurrences(
                data[bounds[block.start] : bounds[block.stop]]
            )
            yield _Lattice(
                lengths[block], start, end, piece, log_probs[piece]
            ), word_ids[block]


class _Trie:
    """A byte-level prefix tree of the pieces. Node 0 is the root (the empty prefix)."""

    def __init__(self, pieces: list[bytes]):
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self.steps = pd.Index(
            [
                nodes[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in nodes
            ]
        )
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self.joins = np.zeros((256, 256), bool)
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            self.joins[pair] = True

    def occurrences(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets, end offsets and piece ids of all piece occurrences in ``data``."""
        start = end = np.arange(len(data))
        data = np.append(data, SPACE)
        node = np.zeros_like(start)
        matches = []
        while len(start):
            node = self.steps.get_indexer(node * 256 + data[end])
            active = np.flatnonzero(node > 0)
            start = start[active]
            end = end[active] + 1
            node = node[active]
            terminal = np.flatnonzero(self.piece_at[node] >= 0)
            matches.append(
                [start[terminal], end[terminal], self.piece_at[node[terminal]]]
            )
        return np.concatenate(matches, axis=1)


class _Lattice:
    """A segmentation lattice with weighted edges. Each segment of n bytes has its own n + 1 nodes."""

    def __init__(
        self,
        lengths: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        piece: np.ndarray,
        weight: np.ndarray,
    ):
        self.segment = np.repeat(np.arange(len(lengths)), lengths)[start]
        self.start, self.end, self.piece, self.weight = (
            start + self.segment,
            end + self.segment,
            piece,
            weight,
        )
        self.exits = np.cumsum(lengths + 1) - 1
        self.entries = self.exits - lengths

    def forward(self) -> np.ndarray:
        """Return the log of the total weight of all paths to each node from the start of its segment."""
        return self._sweep(self.entries, self.start, self.end)

    def backward(self) -> np.ndarray:
        """Return the log of the total weight of all paths from each node to the end of its segment."""
        return self._sweep(self.exits, self.end, self.start)

    def _sweep(
        self, origins: np.ndarray, source: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Accumulate path weights from ``origins`` in log space.

        Edges with the same source depth never share a target, so each depth is one vectorised update.
        """
        depth = np.abs(source - origins[self.segment])
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        source = source[order]
        target = target[order]
        weight = self.weight[order]
        scores = np.full(self.exits[-1] + 1, -np.inf)
        scores[origins] = 0
        for start, stop in pairwise([0, *np.cumsum(np.bincount(depth)).tolist()]):
            next_nodes = target[start:stop]
            scores[next_nodes] = np.logaddexp(
                scores[next_nodes], scores[source[start:stop]] + weight[start:stop]
            )
        return scores
