"""Subword segmentation lattice and n-best path search (Nagata, 1994).

A forward Viterbi pass computes the best prefix score at each byte. A backward A* search uses that as its
heuristic. Because the heuristic is exact, the search expands only the paths that it returns.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd

from pickpost.llm.arrays.ragged import Ragged

NO_PIECE = -1

# Scores are integers so that ties are exact. This sentinel is lower than any valid path score.
UNREACHABLE_SCORE = -(1 << 60)


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level trie of pieces. ``edges[i]`` is the transition to state ``i + 1``, as ``parent * 256 + byte``."""

    edges: pd.Index
    piece_of_state: np.ndarray
    piece_of_byte: np.ndarray
    scores: np.ndarray
    bridges: np.ndarray

    @classmethod
    def of(
        cls, vocab: dict[bytes, int], piece_of_byte: list[int], scores: np.ndarray
    ) -> "PieceTrie":
        transitions: dict[int, int] = {}
        terminal_states = []
        joinable = np.zeros((256, 256), bool)
        for piece in vocab:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        byte_pairs = {pair for piece in vocab for pair in zip(piece, piece[1:])}
        joinable[tuple(np.reshape(list(byte_pairs), (-1, 2)).astype(int).T)] = joinable[
            :, 0x80:0xC0
        ] = True
        piece_of_state = np.full(len(transitions) + 1, NO_PIECE, np.int32)
        piece_of_state[terminal_states] = list(vocab.values())
        scores = np.append(scores, UNREACHABLE_SCORE)
        return cls(
            pd.Index(list(transitions)),
            piece_of_state,
            np.array(piece_of_byte),
            scores,
            joinable,
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that cannot share a piece or UTF-8 character with the previous byte."""
        return ~self.bridges.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def find(self, chunks: Ragged) -> np.ndarray:
        """Return piece ids indexed by ``[length - 1, end]``. Out-of-vocabulary characters use byte fallback."""
        data, layers = chunks.values, []
        is_last = np.zeros(len(data), bool)
        is_last[chunks.bounds[1:] - 1] = True
        char_indices = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
        in_vocab = np.zeros(len(data) + 1, bool)
        pos = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(pos) or not layers:
            states = self.edges.get_indexer(states << 8 | data[pos]) + 1
            pieces = self.piece_of_state[states]
            layer = np.full(len(data) + 1, NO_PIECE, np.int32)
            layer[pos + 1] = pieces
            if len(layers) < 4:
                is_char_piece = (
                    char_indices[pos] == char_indices[pos - len(layers)]
                ) & (pieces != NO_PIECE)
                in_vocab[char_indices[pos[is_char_piece]]] = True
            layers.append(layer)
            active = np.flatnonzero((states > 0) & ~is_last[pos])
            pos, states = pos[active] + 1, states[active]
        oov_positions = np.flatnonzero(~in_vocab[char_indices])
        layers[0][oov_positions + 1] = self.piece_of_byte[data[oov_positions]]
        return np.stack(layers)


class Lattice:
    """Lattices for a batch of chunks after the forward pass. A node is the offset following a byte.

    Per chunk, ``best`` holds the Viterbi path, ``scores`` its score and ``margins`` its gap to the second best.
    """

    def __init__(self, trie: PieceTrie, chunks: Ragged):
        self._bounds = chunks.bounds
        self._pieces = trie.find(chunks)
        self._piece_scores = trie.scores
        self._forward, last_length, node_margins = np.zeros(
            (3, len(chunks.values) + 1), np.int64
        )
        lengths = np.arange(1, len(self._pieces) + 1)[:, None]
        starts = chunks.bounds[:-1]
        ends = chunks.bounds[1:]
        nodes, limits, offset = starts + 1, ends, 1
        while len(nodes):
            path_scores = self._piece_scores[self._pieces[:offset].take(nodes, axis=1)]
            path_scores[: offset - 1] += self._forward[nodes - lengths[: offset - 1]]
            best_indices = path_scores.argmax(axis=0), np.arange(len(nodes))
            best_scores = path_scores[best_indices]
            path_scores[best_indices] = UNREACHABLE_SCORE
            self._forward[nodes], last_length[nodes] = best_scores, best_indices[0] + 1
            node_margins[nodes] = best_scores - path_scores.max(axis=0)
            active = nodes < limits
            nodes = nodes[active] + 1
            limits = limits[active]
            offset = offset + 1

        on_path = np.zeros(len(node_margins), bool)
        nodes, limits = ends, starts
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - last_length[nodes]
            nodes, limits = nodes[nodes > limits], limits[nodes > limits]
        path = np.flatnonzero(on_path)
        pieces = self._pieces[last_length[path] - 1, path]
        self.best = Ragged(pieces, np.searchsorted(path, chunks.bounds, "right"))
        self.scores = self._forward[ends]
        self.margins = np.minimum.reduceat(node_margins[path], self.best.firsts)

    def paths(
        self, chunk_ids: list[int], n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the n-best paths through a chunk sequence as (loss relative to the best, pieces per chunk).

        A partial path's loss is the best total score minus the sum of its suffix and forward scores.
        Every queue entry can be completed with no additional loss, so only ``n_best`` entries are kept.
        """
        ends = [self._bounds.item(chunk_id + 1) for chunk_id in chunk_ids]
        queue = [(0, len(chunk_ids) - 1, ends[-1] if chunk_ids else 0, None)]
        while queue:
            loss, chunk_pos, node, suffix = queue.pop(0)
            if chunk_pos < 0:
                n_best -= 1
                yield loss, _backtrack(suffix, len(chunk_ids))
                continue
            offset = node - self._bounds.item(chunk_ids[chunk_pos])
            base_loss = loss + self._forward.item(node)
            successors = []
            for length, piece in enumerate(self._pieces[:offset, node].tolist(), 1):
                if piece == NO_PIECE:
                    continue
                partial_loss = base_loss - self._piece_scores.item(piece)
                path = (chunk_pos, piece, suffix)
                if length == offset:
                    successors.append(
                        (partial_loss, chunk_pos - 1, ends[chunk_pos - 1], path)
                    )
                else:
                    successors.append(
                        (
                            partial_loss - self._forward.item(node - length),
                            chunk_pos,
                            node - length,
                            path,
                        )
                    )
            queue = sorted(successors + queue, key=itemgetter(0))[:n_best]


def _backtrack(path: tuple | None, num_chunks: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(num_chunks)]
    while path:
        chunk_pos, piece, path = path
        pieces[chunk_pos].append(piece)
    return pieces
