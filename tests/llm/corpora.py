"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Ünï cödé 日本語 🙂\0 nul",
    "a" * 3000,
    "word " * 400,
    "x y " * 3,
]

_SYLLABLES = ("ka", "lo", "mi", "Né", "ru", "Sa", "ti", "vö")


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words of one to five syllables each."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def make_overlapping_corpus(seed: int, documents: int = 60) -> list[Document]:
    """Generate exact, near and partial duplicates, plus edge-case texts and ids. Rows are not sorted by id."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randint(1, 300)) for _ in range(documents // 3)]
    footer = random_text(rng, 30)
    while len(texts) < documents:
        first, second = (rng.choice(texts).split(" ") for _ in range(2))
        edited = [word if rng.random() > 0.01 else "edit" for word in first]
        spliced = (
            first[: rng.randint(0, len(first))] + second[rng.randint(0, len(second)) :]
        )
        variants = [
            " ".join(first),
            " ".join(edited),
            " ".join(spliced),
            "\n".join(first),
        ]
        texts.append(
            rng.choice(
                [*variants, f"{random_text(rng, 25)} {footer} {random_text(rng, 25)}"]
            )
        )
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (2**63 - 1, texts[4]),
        (-(2**63), texts[5]),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ``(start, end)`` spans."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def repeated_positions(
    rows: Sequence[tuple[int | None, Sequence]], window: int
) -> list[set[int]]:
    """Find, by brute force, each row's positions covered by a window that also occurs in a row with a smaller id."""
    min_id_by_window = {}
    for doc_id, tokens in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for start in range(len(tokens) - window + 1):
            min_id_by_window.setdefault(tokens[start : start + window], doc_id)
    return [
        {
            position
            for start in range(len(tokens) - window + 1)
            if doc_id is not None
            and min_id_by_window[tokens[start : start + window]] < doc_id
            for position in range(start, start + window)
        }
        for doc_id, tokens in rows
    ]
