"""Vectorized 64-bit hashing of byte strings, words and n-grams."""

import numpy as np
import xxhash

# The seed of Spark's xxhash64 function.
SEED = 42
# The five primes of the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
# At or above this length, one xxhash call per string is faster than the vectorized implementation.
_LONG_BYTES = 128


def read_lanes(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the 64-bit integer at each byte offset from 0 through ``len(data)``, zero-padding past the end."""
    return np.ndarray(
        (len(data) + 1,), f"{byte_order}u8", data + bytes(8), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step to 64-bit integers. It is bijective, so it adds no collisions."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 33)
    mixed *= _PRIME_2
    mixed ^= mixed >> 29
    mixed *= _PRIME_3
    mixed ^= mixed >> 32
    return mixed


def extend(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Return each sequence's hash after appending one 64-bit value. The empty sequence has hash 0."""
    return mix64(hashes * _PRIME_1 + values.view(np.uint64) + _PRIME_5)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a rolling hash over each window of ``window_size`` consecutive hashes."""
    window_count = max(len(hashes) - window_size + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), _PRIME_1)), out=prefix_sums[1:])
    inverse = np.uint64(pow(int(_PRIME_1), -1, 2**64))
    return mix64(
        (prefix_sums[window_size:] - prefix_sums[:window_count])
        * np.cumprod(np.full(window_count, inverse))
    )


def strided_hashes(values: np.ndarray, stride: int, max_offset: int) -> np.ndarray:
    """Hash ``values[i : i + max_offset + 1 : stride]`` for each ``i`` where ``i + max_offset`` is in bounds."""
    mixed = values * _PRIME_2
    mixed ^= mixed >> 32
    window_count = len(values) - max_offset
    hashes = mixed[:window_count] * _PRIME_1
    for offset in range(stride, max_offset + 1, stride):
        hashes += mixed[offset : offset + window_count]
        hashes *= _PRIME_1
    return hashes


def xxh64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute XXH64 of each ``data[start : start + length]``. Matches Spark's ``xxhash64``, but unsigned."""
    lanes = read_lanes(data)
    state = np.full(len(starts), _PRIME_5 + SEED)
    striped_rows = np.flatnonzero((lengths >= 32) & (lengths < _LONG_BYTES))
    state[striped_rows] = _consume_stripes(
        lanes, starts[striped_rows], lengths[striped_rows] >> 5
    )
    state += lengths.view(np.uint64)
    hashes = mix64(_consume_tails(state, lanes, starts + (lengths & ~31), lengths & 31))
    for row in np.flatnonzero(lengths >= _LONG_BYTES):
        hashes[row] = xxhash.xxh64_intdigest(
            data[starts[row] : starts[row] + lengths[row]], SEED
        )
    return hashes


def _consume_stripes(
    lanes: np.ndarray, starts: np.ndarray, stripe_counts: np.ndarray
) -> np.ndarray:
    prime_1, prime_2 = int(_PRIME_1), int(_PRIME_2)
    initial = np.array(
        [(SEED + term) % 2**64 for term in (prime_1 + prime_2, prime_2, 0, -prime_1)],
        np.uint64,
    )
    accs = np.repeat(initial[:, None], len(starts), axis=1)
    for stripe in range(stripe_counts.max(initial=0)):
        rows = np.flatnonzero(stripe_counts > stripe)
        accs[:, rows] = _round(
            accs[:, rows],
            lanes[starts[rows] + 32 * stripe + np.arange(0, 32, 8)[:, None]],
        )
    state = sum(_rotate_left(acc, bits) for acc, bits in zip(accs, (1, 7, 12, 18)))
    for acc in accs:
        state = (state ^ _round(0, acc)) * _PRIME_1 + _PRIME_4
    return state


def _consume_tails(
    state: np.ndarray, lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    for offset in (0, 8, 16):
        rows = np.flatnonzero(lengths >= offset + 8)
        state[rows] = (
            _rotate_left(state[rows] ^ _round(0, lanes[starts[rows] + offset]), 27)
            * _PRIME_1
            + _PRIME_4
        )
    remaining = lanes[starts + (lengths & ~7)]
    rows = np.flatnonzero(lengths & 4 != 0)
    state[rows] = (
        _rotate_left(state[rows] ^ (remaining[rows] & 0xFFFFFFFF) * _PRIME_1, 23)
        * _PRIME_2
        + _PRIME_3
    )
    remaining[rows] >>= 32
    for byte in range(3):
        rows = np.flatnonzero(lengths & 3 > byte)
        state[rows] = (
            _rotate_left(
                state[rows] ^ (remaining[rows] >> 8 * byte & 0xFF) * _PRIME_5, 11
            )
            * _PRIME_1
        )
    return state


def _round(acc: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lane * _PRIME_2, 31) * _PRIME_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
