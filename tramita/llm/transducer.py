"""SentencePiece tokenization as a cascade of weighted transducers over the tropical semiring.

The normaliser rewrites spaces. The lexicon is a trie that consumes a piece's characters, emits its
id and returns to the root, with a byte fallback arc for out-of-vocabulary characters. Composing it
with a text produces a lattice whose shortest path is the encoding.

A unigram model weights each piece by its negative log probability. BPE scores only define merge
priority, so the best-scoring path is not the BPE tokenization. The BPE cascade therefore ends in a
third automaton, which assigns infinite cost to adjacent pieces that BPE could not produce. Exactly
one path has finite cost (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization
DFA").
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tramita.llm import arrays
from tramita.llm.piece_model import SPACE_MARKER, PieceType, SentencePieceModel

# Lattices are built for this many characters at a time, or for one whole word if that is longer.
LATTICE_CHARS = 1 << 17

# The search is vectorized across lattice segments up to this depth in characters. Deeper arcs are
# relaxed one at a time.
LOCKSTEP_CHARS = 48

# Byte fallback penalty, added to the highest piece cost of a unigram model.
FALLBACK_PENALTY = 10.0

_NO_PIECE = -1


@dataclass(frozen=True)
class Normaliser:
    """Collapses repeated spaces, adds the dummy prefix and replaces space markers with spaces."""

    dummy_prefix: bool
    squeeze_spaces: bool

    def apply(self, texts: pa.StringArray) -> pa.StringArray:
        """Return the normalised form of each text."""
        if self.squeeze_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARKER)
        if self.dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARKER, " ")


class BpePairAcceptor:
    """Lazily expanded acceptor for the pairs of pieces that can be adjacent in BPE output.

    Stores the merge steps that build each piece. A step holds the score of the next merge and the
    leftmost and rightmost symbols before that merge.
    """

    def __init__(self, model: SentencePieceModel, ids: dict[str, int]):
        scores = {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
        if not all(char in ids for text in ids for char in text):
            raise ValueError(
                "every character of a BPE model's pieces must be a piece itself"
            )
        merges = {
            ids[text[:split]] << 32 | ids[text[split:]]: score
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self.merges = pd.Index(list(merges), dtype=np.int64)
        self.merge_scores = np.array([*merges.values(), -np.inf])

        # Step 0 is reserved for the byte fallback, which never merges.
        fallback_id = len(model.pieces)
        steps = [(-np.inf, fallback_id, fallback_id)]
        self.first_step = np.zeros(fallback_id + 1, dtype=np.int64)
        self.buildable = {}
        for text, piece_id in ids.items():
            self.first_step[piece_id], symbols = len(steps), list(text)
            while True:
                pair_scores = [
                    scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(pair_scores, default=-np.inf)
                steps.append((best_score, ids[symbols[0]], ids[symbols[-1]]))
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.buildable[text] = piece_id
        self.next_score, self.left_end, self.right_end = map(np.array, zip(*steps))

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return infinity where a cross-piece merge occurs before both pieces are built, else 0."""
        codes, pairs = pd.factorize(left_ids << 32 | right_ids)
        weights = np.zeros(len(pairs))
        pending = np.arange(len(pairs))
        left_step = self.first_step[pairs >> 32]
        right_step = self.first_step[pairs & 0xFFFFFFFF]
        while len(pending):
            boundary_pair = self.right_end[left_step] << 32 | self.left_end[right_step]
            cross_score = self.merge_scores[self.merges.get_indexer(boundary_pair)]
            left_score = self.next_score[left_step]
            right_score = self.next_score[right_step]
            # Break score ties in favour of the leftmost merge.
            rejected = (cross_score > left_score) & (cross_score >= right_score)
            weights[pending[rejected]] = np.inf
            active = ~rejected & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
            pending = pending[active]
        return weights[codes]


class Encoder:
    """Compiled transducer cascade that encodes texts as token ids."""

    def __init__(self, model: SentencePieceModel):
        self.normaliser = Normaliser(model.dummy_prefix, model.squeeze_spaces)
        ids = model.ids_of(PieceType.NORMAL)
        self.keeps_words_apart = not any(re.search("[^ ] ", text) for text in ids)
        self.merge_order = BpePairAcceptor(model, ids) if model.is_bpe else None

        arcs, outputs = {}, {}
        for text, piece_id in (
            self.merge_order.buildable if self.merge_order else ids
        ).items():
            state = 0
            for char in text:
                state = arcs.setdefault(state << 32 | ord(char), len(arcs) + 1)
            outputs[state] = piece_id
        # Arc n leads to state n + 1, so a failed lookup (-1) maps to state 0, which has no output.
        self.arcs = pd.Index(list(arcs), dtype=np.int64)
        self.outputs = np.array(
            [outputs.get(state, _NO_PIECE) for state in range(len(arcs) + 1)]
        )

        self.fallback = len(model.pieces)
        byte_ids = model.ids_of(PieceType.BYTE)
        self.byte_ids = np.array([byte_ids[f"<0x{byte:02X}>"] for byte in range(256)])
        self.lengths = np.array([*(len(piece.text) for piece in model.pieces), 1])
        costs = np.array(
            [1.0 if model.is_bpe else -piece.score for piece in model.pieces]
        )
        self.costs = np.append(
            costs, costs[list(ids.values())].max() + FALLBACK_PENALTY
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode texts as token ids, deduplicating words first if no piece spans two words."""
        data, offsets = arrays.to_utf8_bytes(self.normaliser.apply(texts))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self.keeps_words_apart:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()

        sizes = pc.binary_length(words.dictionary).to_numpy()
        chunks = arrays.iter_chunk_slices(sizes, LATTICE_CHARS, LATTICE_CHARS)
        encoded = [self._encode_words(words.dictionary[chunk]) for chunk in chunks]
        encoded = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        ids_by_word = encoded.take(words.indices)
        text_offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, ids_by_word.values)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        chars, lengths = arrays.to_code_points(words)
        piece_by_end = self._shortest_path(len(chars), *self._compose(chars, lengths))
        data, offsets = arrays.to_utf8_bytes(words)
        is_char_start = data & 0xC0 != 0x80
        label = piece_by_end[np.cumsum(is_char_start) - 1]
        emitted = np.flatnonzero(
            (label == self.fallback) | (is_char_start & (label != _NO_PIECE))
        )
        ids = np.where(label == self.fallback, self.byte_ids[data], label)[emitted]
        return arrays.as_lists(
            ids.astype(np.int32), np.diff(np.searchsorted(emitted, offsets))
        )

    def _compose(
        self, chars: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every arc in the word lattices, shortest first."""
        word_end = np.repeat(np.cumsum(lengths), lengths)
        start = np.arange(len(chars))
        state = np.zeros(len(chars), dtype=np.int64)
        arcs_by_length = []
        while len(start):
            end = start + len(arcs_by_length) + 1
            state = self.arcs.get_indexer(state << 32 | chars[end - 1]) + 1
            piece = self.outputs[state]
            if not arcs_by_length:
                piece[piece == _NO_PIECE] = self.fallback
            matched = np.flatnonzero(piece != _NO_PIECE)
            arcs_by_length.append((start[matched], end[matched], piece[matched]))
            active = np.flatnonzero((state > 0) & (end < word_end[start]))
            start, state = start[active], state[active]
        return tuple(np.concatenate(parts) for parts in zip(*arcs_by_length))

    def _shortest_path(
        self, size: int, start: np.ndarray, end: np.ndarray, piece: np.ndarray
    ) -> np.ndarray:
        """Return the id of the shortest-path piece ending at each character, or ``_NO_PIECE``.

        All paths go through the positions that no arc spans, so the segments between these cut
        points are independent. One state per position is enough, since under BPE at most one
        finite-cost path reaches it.
        """
        span_deltas = np.bincount(start + 1, minlength=size + 1) - np.bincount(
            end, minlength=size + 1
        )
        is_cut = np.cumsum(span_deltas) == 0
        segment_start = np.maximum.accumulate(np.arange(size + 1) * is_cut)
        depth = np.minimum(end - segment_start[start], LOCKSTEP_CHARS + 1).astype(
            np.uint8
        )
        level_ends = np.cumsum(np.bincount(depth, minlength=LOCKSTEP_CHARS + 2))
        *levels, deep_arcs = np.split(np.argsort(depth, kind="stable"), level_ends[:-1])

        distance = np.full(size + 1, np.inf)
        last_piece = np.full(size + 1, self.fallback)
        for level in filter(len, levels):
            source = start[level]
            target = end[level]
            label = piece[level]
            cost = self.costs[label]
            inner = np.flatnonzero(~is_cut[source])
            cost[inner] += distance[source[inner]] + self._seams(
                last_piece[source[inner]], label[inner]
            )
            np.minimum.at(distance, target, cost)
            best = np.flatnonzero(cost == distance[target])
            last_piece[target[best]] = label[best]

        transition_costs: dict[tuple[int, int], float] = {}
        for arc in deep_arcs[np.argsort(end[deep_arcs], kind="stable")]:
            source = start.item(arc)
            target = end.item(arc)
            label = piece.item(arc)
            pair = last_piece.item(source), label
            if pair not in transition_costs:
                transition_costs[pair] = self._seams(*np.array(pair)[:, None]).item()
            cost = (
                distance.item(source) + transition_costs[pair] + self.costs.item(label)
            )
            if cost <= distance.item(target):
                distance[target], last_piece[target] = cost, label

        path = np.full(size + 1, _NO_PIECE)
        positions = np.flatnonzero(is_cut)[1:]
        while len(positions):
            path[positions] = last_piece[positions]
            positions = positions - self.lengths[last_piece[positions]]
            positions = positions[~is_cut[positions]]
        return path[1:]

    def _seams(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self.merge_order.weights(left, right)
            if self.merge_order
            else np.zeros(len(left))
        )


class Decoder:
    """Deterministic inverse cascade that decodes token ids to texts."""

    def __init__(self, model: SentencePieceModel):
        def get_surface_bytes(piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes.fromhex(piece.text[3:5])
            text_by_type = {
                PieceType.NORMAL: piece.text,
                PieceType.UNKNOWN: model.unknown_surface,
                PieceType.CONTROL: "",
            }
            return text_by_type[piece.kind].encode()

        surfaces = [get_surface_bytes(piece) for piece in model.pieces]
        prefix = b" " if model.dummy_prefix or model.squeeze_spaces else b""
        initial_surfaces = [
            text.removeprefix(prefix) if piece.kind == PieceType.NORMAL else text
            for piece, text in zip(model.pieces, surfaces)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self.is_shown = np.array([bool(text) for text in surfaces])
        self.unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = pc.list_flatten(token_ids).fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.is_shown)), ids, self.unknown)
        visible_indices = np.flatnonzero(self.is_shown[ids])
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        offsets = np.searchsorted(visible_indices, arrays.counts_to_offsets(lengths))
        ids = ids[visible_indices]
        counts = np.diff(offsets)
        ids[offsets[:-1][counts > 0]] += len(self.is_shown)
        joined = pc.binary_join(arrays.as_lists(self.surfaces.take(ids), counts), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (raw.decode(errors="surrogateescape") for raw in joined.to_pylist())
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in texts])
