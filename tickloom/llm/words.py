"""Vectorised word tokenisation for batches of UTF-8 texts, without allocating a Python object per word."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from tickloom.llm.hashing import read_lanes, mix64, xxh64

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
_PREFIX_MASKS = np.array([(1 << 8 * length) - 1 for length in range(8)], np.uint64)

# Translation tables that map every separator to a space. Non-ASCII bytes are left unchanged.
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_WHITESPACE_TABLE = WHITESPACE_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _BYTES
).lower()


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: The translated texts, each followed by a space.
        text_starts: Start offset of each text in ``data``, followed by the length of ``data``.
        starts, ends: Start and end offsets of each word in ``data``.
        offsets: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([*texts, b""]).translate(translation_table)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != _SPACE, prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words shorter than eight bytes never collide with each other."""
        lengths = self.ends - self.starts
        short_lengths = lengths & 7
        packed_bytes = read_lanes(self.data)[self.starts] & _PREFIX_MASKS[short_lengths]
        hashes = mix64(packed_bytes | short_lengths.view(np.uint64) << 56)
        long_indices = np.flatnonzero(lengths >= 8)
        hashes[long_indices] = xxh64(
            self.data, self.starts[long_indices], lengths[long_indices]
        )
        return hashes

    @cached_property
    def spaced(self) -> bytes:
        """All words, each followed by exactly one space."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != _SPACE
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes()

    @cached_property
    def spaced_starts(self) -> np.ndarray:
        """Start offset of each word in :attr:`spaced`, followed by the total length."""
        return lengths_to_offsets(self.ends - self.starts + 1)

    def phrases(
        self, start_indices: np.ndarray, word_counts: np.ndarray | int
    ) -> list[bytes]:
        """Return the ``word_counts`` words (at least one) from each of ``start_indices``, joined by single spaces."""
        starts = self.spaced_starts[start_indices]
        ends = self.spaced_starts[start_indices + word_counts] - 1
        return [
            self.spaced[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
