"""SentencePiece segmentation lattices for a batch of words, with Viterbi and N-best search."""

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from trendloom.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    to_utf8_buffers,
)

SPACE_MARK = "▁"

# End-of-word sentinel. It is one past the maximum code point, so no piece contains it.
_END = 0x110000

# SentencePiece scores an unknown character this much below its least likely piece.
_UNKNOWN_PENALTY = 10.0

# Rank offset that makes a single piece more likely than any two-piece sequence in a typical vocabulary.
_RANK_SHIFT = 200

# Any normalisation other than escaping spaces would change this text.
_NORMALIZATION_PROBE = " Aﬁ²  é\t\n"


class PieceModel:
    """A SentencePiece vocabulary stored as a trie, with piece log-probabilities in `scores`.

    Unigram models provide log-probabilities directly. BPE models only provide merge ranks, so probabilities
    are derived from the ranks using Zipf's law. The best path then often, but not always, matches BPE output.
    """

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        is_byte = np.array(processor.is_byte(ids))
        is_control = np.array(processor.is_control(ids))
        is_normal = ~(
            is_byte | is_control | processor.is_unknown(ids) | processor.is_unused(ids)
        )
        self.unknown_id: int = processor.unk_id()
        self.scores = _log_probabilities(np.array(processor.get_score(ids)), is_normal)

        surfaces = [
            b"" if control else piece.encode()
            for piece, control in zip(pieces, is_control, strict=True)
        ]
        surfaces[self.unknown_id] = " ⁇ ".encode()
        self.byte_ids = (
            np.full(256, self.unknown_id, np.int32) if is_byte.any() else None
        )
        for piece_id in np.flatnonzero(is_byte):
            surfaces[piece_id] = bytes.fromhex(pieces[piece_id][3:5])
            self.byte_ids[surfaces[piece_id][0]] = piece_id
        self.surfaces = pa.array(surfaces)

        piece_to_id = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(1, len(piece) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(["", *prefixes])}
        self.arcs = pd.Index(
            [nodes[prefix[:-1]] * (_END + 1) + ord(prefix[-1]) for prefix in prefixes]
        )
        self.piece_after_arc = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.is_seam = _build_split_table(piece_to_id)

        self.prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        is_identity = (
            processor.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
            == self.prefix + _NORMALIZATION_PROBE
        )
        self._normalizer = None if is_identity else processor

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation and dummy prefix, if any, to the texts."""
        if self._normalizer:
            return pa.array(
                [
                    self._normalizer.normalize(text).replace(SPACE_MARK, " ")
                    for text in texts.to_pylist()
                ]
            )
        return pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(self.prefix, texts, "")
        )


class Lattice:
    """A segmentation lattice with a node at each character boundary and an edge for each matching piece.

    The forward Viterbi pass is vectorised across all words. It computes the best path score at each node and
    each edge's `loss`: the gap between its end node's score and the best path that arrives through that edge.
    """

    def __init__(self, words: pa.Array, model: PieceModel):
        self._model = model
        terminated_words = pc.binary_join_element_wise(words, "", " ")
        code_points, offsets = to_code_points(terminated_words)
        self._content = to_utf8_buffers(terminated_words)[0]
        self._byte_of = np.flatnonzero(self._content & 0xC0 != 0x80).astype(np.int32)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        code_points = code_points.copy()
        code_points[self._lasts] = _END
        self._start, end_nodes, self._piece = _build_edges(code_points, model)
        self._incoming = lengths_to_offsets(
            np.bincount(end_nodes, minlength=len(code_points))
        ).astype(np.int32)
        self.scores, self._loss = self._forward_pass(end_nodes, offsets)
        self._best_edge, self._least_detour = self._choices(end_nodes, len(code_points))

    def _forward_pass(
        self, end_nodes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best score for each word and the loss for each edge."""
        edges_by_depth, depth_offsets = _sort_edges_by_depth(end_nodes, offsets)
        forward = np.full(offsets[-1], -np.inf)
        loss = np.empty(len(end_nodes))
        forward[self._firsts] = 0.0
        for start, stop in pairwise(depth_offsets):
            edges = edges_by_depth[start:stop]
            nodes = end_nodes[edges]
            path_scores = (
                forward[self._start[edges]] + self._model.scores[self._piece[edges]]
            )
            np.maximum.at(forward, nodes, path_scores)
            loss[edges] = forward[nodes] - path_scores
        return forward[self._lasts], loss

    def _choices(
        self, end_nodes: np.ndarray, n_nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's first zero-loss incoming edge and the minimum loss of its other incoming edges."""
        selected = np.flatnonzero(self._loss == 0).astype(np.int32)
        selected = selected[run_start_mask(end_nodes[selected])]
        best_edge = np.full(n_nodes, -1, np.int32)
        second_best_loss = np.full(n_nodes, np.inf)
        best_edge[end_nodes[selected]] = selected
        np.minimum.at(
            second_best_loss,
            np.delete(end_nodes, selected),
            np.delete(self._loss, selected),
        )
        return best_edge, second_best_loss

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's best path as piece ids and offsets, and its margin over the second best (inf if none)."""
        on_path = np.zeros(len(self._piece), bool)
        margins = np.full(len(self._lasts), np.inf)
        word_indices = np.arange(len(self._lasts))
        nodes = self._lasts
        while len(word_indices):
            edges = self._best_edge[nodes]
            on_path[edges] = True
            margins[word_indices] = np.minimum(
                margins[word_indices], self._least_detour[nodes]
            )
            is_active = self._start[edges] > self._firsts[word_indices]
            word_indices = word_indices[is_active]
            nodes = self._start[edges[is_active]]

        ids = self._piece[on_path]
        starts = self._start[on_path]
        counts = np.ones(len(ids), np.int64)
        if self._model.byte_ids is not None:
            is_unknown = ids == self._model.unknown_id
            byte_starts = self._byte_of[starts[is_unknown]]
            counts[is_unknown] = self._byte_of[starts[is_unknown] + 1] - byte_starts
            ids = np.repeat(ids, counts)
            fallback_bytes = self._content[
                concat_ranges(byte_starts, counts[is_unknown])
            ]
            ids[ids == self._model.unknown_id] = self._model.byte_ids[fallback_bytes]
        return (
            ids,
            lengths_to_offsets(counts)[
                np.searchsorted(starts, np.append(self._firsts, len(self._byte_of)))
            ],
            margins,
        )

    def paths(self, word_index: int) -> Iterator[tuple[float, list[int]]]:
        """Yield all paths for a word, best first, as (loss relative to the best path, piece ids).

        Uses backward A* search from the end of the word (Soong and Huang, 1991). Forward scores are an exact
        heuristic, so a partial path's cumulative loss equals that of its best completion, and only paths that
        appear in the results are expanded. Ties are broken in favour of the longer last piece.
        """
        start_node = int(self._firsts[word_index])
        queue: list[tuple[float, int, int, tuple | None]] = [
            (0.0, 0, int(self._lasts[word_index]), None)
        ]
        push_count = 0
        while queue:
            loss, _, node, path = heappop(queue)
            if node == start_node:
                yield loss, self._ids(path)
                continue
            for edge in range(
                self._incoming.item(node + 1) - 1, self._incoming.item(node) - 1, -1
            ):
                push_count += 1
                heappush(
                    queue,
                    (
                        loss + self._loss.item(edge),
                        -push_count,
                        self._start.item(edge),
                        (edge, path),
                    ),
                )

    def _ids(self, path: tuple | None) -> list[int]:
        ids = []
        while path:
            edge, path = path
            if (
                piece_id := self._piece.item(edge)
            ) != self._model.unknown_id or self._model.byte_ids is None:
                ids.append(piece_id)
            else:
                start, stop = self._byte_of[self._start[edge] : self._start[edge] + 2]
                ids += self._model.byte_ids[self._content[start:stop]].tolist()
        return ids


def _build_edges(code_points: np.ndarray, model: PieceModel) -> list[np.ndarray]:
    """Return the start nodes, end nodes and piece ids of all edges, sorted by end node, then longest first."""
    edge_batches, is_covered = [], code_points == _END
    starts = np.flatnonzero(~is_covered).astype(np.int32)
    nodes = np.int64(0)
    length = 0
    while len(starts):
        arcs = model.arcs.get_indexer(nodes * (_END + 1) + code_points[starts + length])
        starts = starts[arcs >= 0]
        arcs = arcs[arcs >= 0]
        length = length + 1
        piece_ids = model.piece_after_arc[arcs]
        nodes = arcs + 1
        match_starts = starts[piece_ids >= 0]
        edge_batches.append(
            (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
        )
        if length == 1:
            is_covered[match_starts] = True
    unknown = np.flatnonzero(~is_covered).astype(np.int32)
    edge_batches.insert(
        0, (unknown, unknown + 1, np.full(len(unknown), model.unknown_id, np.int32))
    )
    columns = [
        np.concatenate(parts) for parts in zip(*reversed(edge_batches), strict=True)
    ]
    edge_batches.clear()
    order = np.argsort(columns[1], kind="stable")
    for column in columns:
        column[:] = column[order]
    return columns


def _sort_edges_by_depth(
    end_nodes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edge indices sorted by depth (end position within the word), and the offsets of each depth group."""
    lengths = np.diff(offsets)
    depths = concat_ranges(np.zeros_like(lengths), lengths).astype(
        np.min_scalar_type(lengths.max(initial=0))
    )[end_nodes]
    depth_offsets = lengths_to_offsets(np.bincount(depths))
    return np.argsort(depths, kind="stable"), depth_offsets


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table, indexed by packed byte pair, of the character boundaries that no piece spans."""
    can_split = np.arange(2**16) & 0xC0 != 0x80
    can_split[
        [
            first << 8 | second
            for piece in pieces
            for first, second in pairwise(piece.encode())
        ]
    ] = False
    return can_split


def _log_probabilities(scores: np.ndarray, is_normal: np.ndarray) -> np.ndarray:
    """Convert piece scores to log-probabilities, treating all-integer scores as BPE merge ranks."""
    if np.all(scores == np.round(scores)):
        frequencies = 1 / (np.cumsum(is_normal) + _RANK_SHIFT)
        scores = np.log(frequencies / frequencies[is_normal].sum())
    return np.where(is_normal, scores, scores[is_normal].min() - _UNKNOWN_PENALTY)
