"""Array-backed SentencePiece vocabulary and segmentation lattice for batches of texts."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tickloom.llm.hashing import extend, mix64

# SentencePiece's whitespace marker, and the unknown piece's surface form and penalty relative to the minimum score.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0
# Probe string that is altered by every SentencePiece normalisation rule.
_NORMALISATION_PROBE = " ﬁ  Ａ\tB\n"
_CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])
_NO_PIECE = -1


class Vocabulary:
    """A model's pieces, encoded as UTF-8 and indexed by a trie.

    Unigram models score pieces with log probabilities. BPE models only provide ranks, so their probabilities are
    derived from rank using Zipf's law.

    Attributes:
        log_probabilities: Log probabilities indexed by piece id.
        joins: Whether two bytes can be adjacent within a piece. Any other byte pair is always a piece boundary.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._adds_prefix = processor.normalize("a").startswith(_SPACE_MARK)
        self._is_verbatim = (
            self._normalised(_NORMALISATION_PROBE)
            == (" " * self._adds_prefix + _NORMALISATION_PROBE).encode()
        )

        surfaces, pieces = [], {}
        self._unknown = processor.unk_id()
        self._fallbacks = np.full(256, self._unknown)
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._fallbacks[surfaces[-1][0]] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_SURFACE.encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                pieces[piece_id] = surfaces[-1]
        self._surfaces = pa.array(surfaces, pa.large_binary())

        scores = np.array([processor.get_score(piece_id) for piece_id in pieces])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(weights / weights.sum())
        self.log_probabilities = np.full(len(surfaces), scores.min() - _UNKNOWN_PENALTY)
        self.log_probabilities[list(pieces)] = scores
        self._build_trie(pieces)

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        states = {b"": 0}
        self.joins = np.zeros((256, 256), bool)
        self.joins[0x80:, 0x80:0xC0] = True
        for piece in pieces.values():
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
            for byte_pair in pairwise(piece):
                self.joins[byte_pair] = True
        self._steps = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self._steps[
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
        ] = range(1, len(states))
        self._piece_of_state = np.full(len(states), _NO_PIECE, np.int32)
        self._piece_of_state[[states[piece] for piece in pieces.values()]] = list(
            pieces
        )

    def _normalised(self, text: str) -> bytes:
        return self._processor.normalize(text).replace(_SPACE_MARK, " ").encode()

    def normalise(self, text: bytes) -> bytes:
        """Apply the model's normalisation, prepending a space if the model uses a dummy prefix."""
        if self._is_verbatim:
            return b" " + text if text and self._adds_prefix else text
        return self._normalised(text.decode(errors="replace"))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray | int, np.ndarray]]:
        """Yield batches of pieces that match ``data`` at ``starts`` and are at most ``max_lengths`` bytes long.

        Each batch is (indices into ``starts``, lengths, piece ids), with at most one match per start. Characters not
        in the vocabulary also yield byte fallback pieces, or the unknown piece if the model has no byte fallback.
        """
        char_widths = np.minimum(_CHARACTER_BYTES.take(data[starts]), max_lengths)
        is_known_char = np.zeros(len(starts), bool)
        rows = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(rows):
            states = self._steps[256 * states + data[length:][starts[rows]]].astype(
                np.int64
            )
            length += 1
            piece_ids = self._piece_of_state[states]
            terminal_indices = np.flatnonzero(piece_ids != _NO_PIECE)
            matched_rows = rows[terminal_indices]
            yield matched_rows, length, piece_ids[terminal_indices]
            is_known_char[matched_rows[char_widths[matched_rows] == length]] = True
            active = np.flatnonzero((states != 0) & (max_lengths[rows] > length))
            rows, states = rows[active], states[active]
        rows = np.flatnonzero(~is_known_char)
        fallback_ids = self._fallbacks[data[starts[rows]]]
        yield rows, np.where(
            fallback_ids == self._unknown, char_widths[rows], 1
        ), fallback_ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8. Null lists stay null; null or out-of-range ids decode as unknown."""
        flat_ids = ids.flatten().fill_null(_NO_PIECE).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._processor.unk_id(),
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        pieces = pa.LargeListArray.from_arrays(
            offsets, self._surfaces.take(valid_ids), mask=ids.is_null()
        )
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        if self._adds_prefix:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return texts.cast(pa.binary())


@lru_cache(2)
def vocabulary_of(model: bytes) -> Vocabulary:
    """Return the vocabulary of a serialised model, cached per worker."""
    return Vocabulary(model)


class Lattice:
    """Segmentation lattice for a batch of texts, with piece probabilities raised to the power ``alpha``.

    Texts are split into *units* at boundaries that no piece can span, and units are deduplicated. A node is a position
    in a distinct unit; node 0 is the shared end node. Edge probabilities are conditional on the source node and
    marginalised over all continuations, so a random walk along the edges yields an exact sample.

    Attributes:
        unit_offsets: The index of each text's first unit, followed by the total unit count.
        first_edges: The index of each node's first outgoing edge, followed by the total edge count.
        pieces, targets, log_chances: The piece id, target node and log probability of each edge.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[bytes], alpha: float):
        texts = [vocabulary.normalise(text) for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.unit_offsets = np.searchsorted(boundaries, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        units = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        )

        lengths = pc.binary_length(units.dictionary).to_numpy()
        offsets = lengths_to_offsets(lengths)
        remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
        unit_data = np.frombuffer(
            units.dictionary.buffers()[2] or b"", np.uint8, offsets[-1]
        )

        # Order nodes by distance from the unit's end, so each level is a contiguous slice of nodes and of edges.
        starts = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(lengths.max(initial=0))),
            kind="stable",
        )
        nodes = np.zeros(len(starts) + 1, np.int32)
        nodes[starts] = np.arange(1, len(starts) + 1)
        self._entries = nodes[offsets[:-1]].take(units.indices.to_numpy())
        nodes[offsets] = 0
        matches = list(vocabulary.matches(unit_data, starts, remaining_bytes[starts]))
        out_degrees = np.zeros(len(nodes), np.int16)
        for rows, _, _ in matches:
            out_degrees[1:][rows] += 1
        self.first_edges = lengths_to_offsets(out_degrees)
        self._has_siblings = np.repeat(out_degrees > 1, out_degrees)
        self.pieces, self.targets = np.empty((2, self.first_edges[-1]), np.int32)
        next_slots = self.first_edges[1:-1].copy()
        for rows, piece_lengths, piece_ids in reversed(matches):
            edges = next_slots[rows]
            self.pieces[edges], self.targets[edges], next_slots[rows] = (
                piece_ids,
                nodes[starts[rows] + piece_lengths],
                edges + 1,
            )
        self._normalise(
            (alpha * vocabulary.log_probabilities).take(self.pieces),
            1 + lengths_to_offsets(np.bincount(remaining_bytes)[1:]),
        )

    def _normalise(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        """Convert edge scores to conditional probabilities in a single backward pass."""
        backward_scores = np.zeros(len(self.first_edges) - 1)
        out_degrees = np.diff(self.first_edges)
        for start, end in pairwise(level_offsets.tolist()):
            edges = slice(self.first_edges[start], self.first_edges[end])
            edge_offsets = self.first_edges[start:end] - edges.start
            counts = out_degrees[start:end]
            suffix_scores = scores[edges] + backward_scores[self.targets[edges]]
            max_scores = np.maximum.reduceat(suffix_scores, edge_offsets)
            log_sums = max_scores + np.log(
                np.add.reduceat(
                    np.exp(suffix_scores - max_scores.repeat(counts)), edge_offsets
                )
            )
            backward_scores[start:end], scores[edges] = (
                log_sums,
                suffix_scores - log_sums.repeat(counts),
            )
        self.log_chances = scores

        self._cumulative = np.exp(scores)
        nodes = np.arange(len(out_degrees))
        for slot in range(1, out_degrees.max()):
            nodes = nodes[out_degrees[nodes] > slot + 1]
            edges = self.first_edges[nodes] + slot
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[self.first_edges[2:] - 1] = np.inf

    def siblings(self, edge: int) -> list[int]:
        """Return the other edges with the same source node as ``edge``."""
        node = self.first_edges.searchsorted(edge, "right")
        return [
            other
            for other in range(self.first_edges[node - 1], self.first_edges[node])
            if other != edge
        ]

    def log_leaving(self, edges: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of taking a sibling instead of each edge, given the edges' log probabilities."""
        is_near_certain = log_probs > -1e-6
        log_complements = np.where(
            is_near_certain, -np.inf, np.log(1 - np.exp(np.minimum(log_probs, -1e-6)))
        )
        # When p is close to 1, sum the siblings directly to avoid catastrophic cancellation in 1 - p.
        for i in np.flatnonzero(is_near_certain & self._has_siblings[edges]):
            log_complements[i] = np.logaddexp.reduce(
                self.log_chances[self.siblings(edges[i])]
            )
        return log_complements

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path through every unit, returning the edges in text order and each unit's offset into them.

        Each text's path depends only on its own seed and is independent of the rest of the batch.
        """
        unit_counts = np.diff(self.unit_offsets)
        rng_states = extend(
            seeds[lengths_to_segment_ids(unit_counts)],
            concat_ranges(np.zeros_like(unit_counts), unit_counts),
        )
        units = np.arange(len(self._entries))
        nodes = self._entries
        lengths = np.zeros(len(units), np.int64)
        steps = []
        while len(units):
            uniforms = (rng_states >> 11).view(np.int64) * 2.0**-53
            edges = self.first_edges.take(nodes)
            pending = np.flatnonzero(self._cumulative[edges] <= uniforms)
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    np.flatnonzero(
                        self._cumulative[edges[pending]] <= uniforms[pending]
                    )
                ]
            steps.append((units, edges))
            lengths[units] = len(steps)
            nodes = self.targets[edges]
            active = np.flatnonzero(nodes != 0)
            units = units[active]
            nodes = nodes[active]
            rng_states = mix64(rng_states[active] + 1)
        offsets = lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (units, edges) in enumerate(steps):
            path[offsets[units] + step] = edges
        return path, offsets
