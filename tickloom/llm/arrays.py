"""Sorting, grouping and ragged-array utilities for task-local integer arrays."""

from collections.abc import Iterator, Sequence

import numpy as np


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of every element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by 64-bit integer keys, most significant key first.

    Sorting values is several times faster than an argsort, so this is a radix sort in which each pass sorts
    64-bit words with a wide digit in the high bits and the row index in the low bits.
    """
    order = None
    for digit in _radix_digits(keys) if len(keys[0]) else ():
        order = (
            _argsort_digit(digit)
            if order is None
            else order.take(_argsort_digit(digit.take(order)))
        )
    return np.arange(len(keys[0])) if order is None else order


def _argsort_digit(digit: np.ndarray) -> np.ndarray:
    """Return the stable argsort of words whose low bits are reserved for the row index. Overwrites ``digit``."""
    digit |= np.arange(len(digit), dtype=np.uint64)
    digit.sort()
    digit &= (1 << len(digit).bit_length()) - 1
    return digit.view(np.int64)


def _subtract_min(key: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each value's offset from the minimum, and the bit width of the largest offset."""
    offsets = (key - key.min()).view(np.uint64)
    return offsets, int(offsets.max()).bit_length()


def _radix_digits(keys: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the keys' varying bits as radix digits, least significant first, reserving low bits for the row index."""
    index_bits = len(keys[0]).bit_length()
    digit, filled_bits = None, index_bits
    for offsets, bit_width in map(_subtract_min, reversed(keys)):
        consumed_bits = 0
        while consumed_bits < bit_width:
            part = offsets >> consumed_bits
            part <<= filled_bits
            digit = part if digit is None else np.bitwise_or(part, digit, out=part)
            part_bits = min(bit_width - consumed_bits, 64 - filled_bits)
            consumed_bits = consumed_bits + part_bits
            filled_bits = filled_bits + part_bits
            if filled_bits == 64:
                yield digit
                digit, filled_bits = None, index_bits
    if digit is not None:
        yield digit


def _sort_rows(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the stable sort indices and the sorted keys.

    A single key is sorted in one pass over its leading bits. This orders nearly all hashes, and a merge sort,
    which is linear on nearly sorted input, resolves the rest.
    """
    if len(keys) > 1 or not len(keys[0]):
        order = stable_argsort(*keys)
        return order, [key.take(order) for key in keys]
    prefixes, bit_width = _subtract_min(keys[0])
    index_bits = len(prefixes).bit_length()
    prefixes >>= max(bit_width + index_bits - 64, 0)
    prefixes <<= index_bits
    order = _argsort_digit(prefixes)
    sorted_key = keys[0].take(order)
    if (sorted_key[1:] < sorted_key[:-1]).any():
        fixup_order = np.argsort(sorted_key, kind="stable")
        order, sorted_key = order.take(fixup_order), sorted_key.take(fixup_order)
    return order, [sorted_key]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


class Groups:
    """Rows grouped by key, with groups numbered in key order. ``keys`` holds each group's key values."""

    def __init__(self, *keys: np.ndarray):
        self.order, sorted_keys = _sort_rows(keys)
        self._heads = run_start_mask(*sorted_keys)
        self.starts = np.flatnonzero(self._heads)
        self.keys = [key.take(self.starts) for key in sorted_keys]

    def __len__(self) -> int:
        return len(self.starts)

    def first_rows(self) -> np.ndarray:
        """Return the index of the first row in each group."""
        return self.order[self.starts]

    def sizes(self) -> np.ndarray:
        """Return the number of rows in each group."""
        return np.diff(self.starts, append=len(self.order))

    def labels(self) -> np.ndarray:
        """Return each row's group id, which is the zero-based dense rank of its keys."""
        increments = self._heads.astype(np.int64)
        increments[:1] = 0
        labels = np.empty_like(increments)
        labels[self.order] = np.cumsum(increments, out=increments)
        return labels

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` per group with ``ufunc``, such as ``np.add`` for a sum."""
        return ufunc.reduceat(values[self.order], self.starts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
