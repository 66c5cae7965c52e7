"""Document-level statistics for text quality filtering in any whitespace-delimited language."""

import numpy as np

from tickloom.llm.arrays import run_start_mask
from tickloom.llm.hashing import window_hashes
from tickloom.llm.words import LOWER_WHITESPACE_TABLE, Words

# Each byte class yields one statistic: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case_share": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "space_share": b" \t\n\v\f\r",
    "sentence_mark_share": b".,;:?",
    "exclamation_share": b"!",
    "bracket_share": b"()[]{}<>",
    "symbol_share": b"#$%&*+=@\\^_`|~/",
    "non_ascii_share": bytes(range(128, 256)),
}
_WORD_STATISTICS = (
    "words",
    "mean_word_length",
    "word_length_spread",
    "long_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "top_pair_share",
    "repeated_pair_share",
    "top_phrase_share",
    "repeated_phrase_share",
)
_LINE_STATISTICS = (
    "mean_line_length",
    "repeated_line_share",
    "finished_line_share",
    "bullet_line_share",
)
STATISTICS = (
    "bytes",
    "byte_entropy",
    *_BYTE_CLASSES,
    *_WORD_STATISTICS,
    *_LINE_STATISTICS,
)

_LONG_WORD_BYTES = 25
_PHRASE_WORDS = 5
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_BULLETS = (b"-", b"*", "•".encode())


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per UTF-8 text. Empty texts produce all zeros."""
    line_stats = np.array([_compute_line_statistics(text) for text in texts]).reshape(
        len(texts), len(_LINE_STATISTICS)
    )
    return np.column_stack(
        [*_compute_byte_statistics(texts), *_compute_word_statistics(texts), line_stats]
    ).astype(np.float32)


def _compute_byte_statistics(texts: list[bytes]) -> list[np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    ).reshape(-1, 256)
    sizes = counts.sum(axis=1)
    frequencies = counts / np.maximum(sizes, 1)[:, None]
    entropy = -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(axis=1)
    return [
        sizes,
        entropy,
        *(
            frequencies[:, list(byte_class)].sum(axis=1)
            for byte_class in _BYTE_CLASSES.values()
        ),
    ]


def _compute_word_statistics(texts: list[bytes]) -> list[np.ndarray]:
    words = Words(texts, LOWER_WHITESPACE_TABLE)
    text_indices = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    mean_length = mean_per_text(lengths)
    std_length = np.sqrt(np.maximum(mean_per_text(lengths**2) - mean_length**2, 0))
    statistics = [
        words.counts,
        mean_length,
        std_length,
        mean_per_text(lengths > _LONG_WORD_BYTES),
        mean_per_text(~run_start_mask(text_indices, hashes)),
    ]
    for ngram_size in (1, 2, _PHRASE_WORDS):
        statistics += _compute_ngram_repetition(
            words,
            text_indices,
            window_hashes(hashes, ngram_size) if ngram_size > 1 else hashes,
            ngram_size,
        )
    return statistics


def _compute_ngram_repetition(
    words: Words, text_indices: np.ndarray, hashes: np.ndarray, ngram_size: int
) -> list[np.ndarray]:
    """Return, per text, the fractions of n-grams that repeat the most frequent n-gram and any earlier n-gram."""
    num_texts = len(words.counts)
    ngram_text_indices = text_indices[: len(hashes)]
    hash_bits = 63 - num_texts.bit_length()
    keys = (
        ngram_text_indices << hash_bits | (hashes >> 64 - hash_bits).view(np.int64)
    )[ngram_text_indices == text_indices[ngram_size - 1 :]]
    keys.sort()
    duplicate_keys = keys[~run_start_mask(keys)]
    run_starts = np.flatnonzero(run_start_mask(duplicate_keys))
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_repeats,
        duplicate_keys[run_starts] >> hash_bits,
        np.diff(run_starts, append=len(duplicate_keys)),
    )
    ngram_counts = np.maximum(words.counts - ngram_size + 1, 1)
    return [
        max_repeats / ngram_counts,
        np.bincount(duplicate_keys >> hash_bits, minlength=num_texts) / ngram_counts,
    ]


def _compute_line_statistics(text: bytes) -> list[float]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    totals = (
        sum(map(len, lines)),
        len(lines) - len(set(lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines),
        sum(line.startswith(_BULLETS) for line in lines),
    )
    return [total / max(len(lines), 1) for total in totals]
