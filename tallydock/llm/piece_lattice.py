"""Forward-filtering backward-sampling over the lattice of all subword segmentations of a text (Kudo, 2018).

If two adjacent bytes never occur together in a piece, no piece can span them, so the lattice splits there into
independent *chunks* (roughly words). The forward pass runs once per distinct chunk in a batch, and each occurrence is
then sampled independently.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tallydock.llm.arrays import (
    to_binary_array,
    flatten_strings,
    mix64,
    lengths_to_offsets,
)

_SPACE_MARK = "▁"
_PROBABILITY_BITS = 30


class PieceVocabulary:
    """Vocabulary of a SentencePiece model with byte fallback: piece bytes, log weights and a trie for matching.

    A unigram model's scores are log probabilities. A BPE model only has merge ranks, so its pieces are weighted by
    Zipf's law over those ranks. Text normalisation is skipped because it is not reversible.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot spell every text"
            )
        self.adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            i: model.id_to_piece(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        pieces = {
            i: piece.replace(_SPACE_MARK, " ").encode() for i, piece in pieces.items()
        }
        bytes_by_id = pieces | {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in ids], pa.large_binary()
        )

        self.log_weights = np.array([model.get_score(i) for i in ids])
        if (self.log_weights == self.log_weights.round()).all():
            self.log_weights = -np.log((np.array(ids) + 1) * np.log(len(ids)))

        nodes, transitions = {b"": 0}, []
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in pieces.values():
            self.joined[list(piece[:-1]), list(piece[1:])] = True
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    transitions.append(nodes[piece[: end - 1]] << 8 | piece[end - 1])
        # Trie transition `i`, a packed (node, byte) pair, leads to node `i + 1`.
        self.steps = pd.Index(transitions)
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces.values()]] = list(pieces)


def sample_pieces(
    vocabulary: PieceVocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.ListArray:
    """Sample one segmentation per text, weighted by the product of its piece weights raised to the power `alpha`.

    Random bits come from hashing the text's seed and the byte position, so they do not depend on the rest of the batch.
    """
    data, text_offsets = flatten_strings(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    lattice = _Lattice(vocabulary, *flatten_strings(chunks.dictionary), alpha)

    sampled_ids = np.full(len(data), -1, np.int32)
    position = chunk_offsets[1:] - 1
    node = lattice.last_nodes[chunks.indices.to_numpy()]
    chunk_seeds = np.repeat(
        seeds - text_offsets[:-1], np.diff(np.searchsorted(chunk_offsets, text_offsets))
    )
    while len(node):
        edge = lattice.draw(node, mix64((chunk_seeds + position).view(np.uint64)))
        sampled_ids[position] = lattice.pieces[edge]
        node = lattice.sources[edge]
        active = np.flatnonzero(node >= 0)
        position = (position - lattice.lengths[edge])[active]
        node = node[active]
        chunk_seeds = chunk_seeds[active]
    ends = np.flatnonzero(sampled_ids >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(ends, text_offsets), sampled_ids[ends], mask=texts.is_null()
    )


class _Lattice:
    """Forward-filtered lattices of distinct chunks, with a node at each piece end and node -1 as the shared start.

    Nodes are ordered by depth within their chunk, and edges by target node, so that each step of the forward pass is
    vectorised across all chunks.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ):
        sizes = np.diff(offsets)
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        matches = _match_pieces(vocabulary, data, np.repeat(sizes, sizes) - depths)
        match_ends = [starts + length - 1 for length, starts, _ in matches]
        in_degrees = np.bincount(np.concatenate(match_ends), minlength=len(data))
        reached = np.flatnonzero(in_degrees)
        reached = reached[
            np.argsort(
                depths[reached].astype(np.min_scalar_type(sizes.max(initial=0))),
                kind="stable",
            )
        ]
        nodes = np.empty(len(data), np.int32)
        nodes[reached] = np.arange(len(reached))
        self.last_nodes = nodes[offsets[1:] - 1]
        self.first_edges = lengths_to_offsets(in_degrees[reached])

        self.sources, self.pieces, self.lengths = np.empty(
            (3, self.first_edges[-1]), np.int32
        )
        prev_nodes = np.where(depths > 0, np.roll(nodes, 1), -1)
        next_free_edge = self.first_edges.copy()
        for (length, starts, pieces), ends in zip(matches, match_ends, strict=True):
            targets = nodes[ends]
            edges = next_free_edge[targets]
            self.sources[edges], self.pieces[edges], self.lengths[edges] = (
                prev_nodes[starts],
                pieces,
                length,
            )
            next_free_edge[targets] = edges + 1

        # Use fixed-point probabilities so that the cumulative sum is exact regardless of the rest of the batch.
        log_forward = np.zeros(len(reached) + 1)
        edge_probs = np.empty(len(self.pieces), np.int32)
        for low, high in pairwise(
            lengths_to_offsets(np.bincount(depths[reached])).tolist()
        ):
            bounds = self.first_edges[low : high + 1]
            edges = slice(bounds[0], bounds[-1])
            group_starts = bounds[:-1] - bounds[0]
            counts = np.diff(bounds)
            scores = (
                log_forward[self.sources[edges]]
                + alpha * vocabulary.log_weights[self.pieces[edges]]
            )
            max_scores = np.maximum.reduceat(scores, group_starts)
            weights = np.exp(scores - np.repeat(max_scores, counts))
            totals = np.add.reduceat(weights, group_starts)
            log_forward[low:high] = max_scores + np.log(totals)
            edge_probs[edges] = weights * np.repeat(
                (1 << _PROBABILITY_BITS) / totals, counts
            )
        self.cumulative = lengths_to_offsets(edge_probs)

    def draw(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node, in proportion to its contribution to the node's forward weight."""
        edges = self.first_edges[nodes]
        low = self.cumulative[edges]
        high = self.cumulative[self.first_edges[nodes + 1]]
        thresholds = low + ((random_bits >> 32).view(np.int64) * (high - low) >> 32)
        pending = np.flatnonzero(self.cumulative[edges + 1] <= thresholds)
        while len(pending):
            edges[pending] += 1
            pending = pending[
                self.cumulative[edges[pending] + 1] <= thresholds[pending]
            ]
        return edges


def _match_pieces(
    vocabulary: PieceVocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return matches as (length, start offsets, piece ids), with byte fallback for out-of-vocabulary characters."""
    is_char_start = data & 0xC0 != 0x80
    starts = np.flatnonzero(is_char_start)
    char_indices = np.cumsum(is_char_start) - 1
    char_lengths = np.diff(starts, append=len(data))
    is_piece = np.zeros(len(starts), bool)
    node = np.zeros(len(starts), np.int64)
    matches = []
    while len(starts):
        length = len(matches) + 1
        node = vocabulary.steps.get_indexer(node << 8 | data[starts + length - 1]) + 1
        pieces = vocabulary.piece_at[node]
        matches.append((length, starts[pieces >= 0], pieces[pieces >= 0]))
        first_chars = char_indices[matches[-1][1]]
        is_piece[first_chars[char_lengths[first_chars] == length]] = True
        active = (node > 0) & (remaining_bytes[starts] > length)
        starts, node = starts[active], node[active]
    fallback_positions = np.flatnonzero(~is_piece[char_indices])
    return [
        *matches,
        (1, fallback_positions, vocabulary.byte_ids[data[fallback_positions]]),
    ]
