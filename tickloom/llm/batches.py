"""Apply vectorised kernels to a text column in size-bounded chunks and add the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import bounded_slices, lengths_to_offsets
from tickloom.llm.memory import released_when_idle
from tickloom.plans.workers import ship_library

CHUNK_BYTES = 2**20
SPANS_TYPE = "array<struct<start: long, end: long>>"
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64

Fields = Mapping[str, Any]


def to_utf8(column: str | Column) -> Column:
    """Cast a column to UTF-8 bytes, treating null as an empty string."""
    text = F.col(column) if isinstance(column, str) else column
    return coalesce(text.cast("string"), lit("")).cast("binary")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with at most ``limit`` bytes in ``column``; an oversized value is never split."""
    pending, remaining_bytes = [], limit
    with released_when_idle():
        for batch in batches:
            sizes = (
                pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
                + _ROW_BYTES
            )
            for row_slice in bounded_slices(sizes, limit):
                slice_bytes = sizes[row_slice].sum()
                if pending and slice_bytes > remaining_bytes:
                    yield pa.Table.from_batches(pending)
                    pending, remaining_bytes = [], limit
                pending.append(batch[row_slice])
                remaining_bytes -= slice_bytes
        if pending:
            yield pa.Table.from_batches(pending)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the values of the binary ``text`` column in lists of about ``limit`` bytes."""
    return (chunk["text"].to_pylist() for chunk in iter_chunks(batches, "text", limit))


def annotate(
    df: DataFrame,
    kernel: Callable[..., Fields],
    output_schema: str,
    text_col: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from a text column, without a shuffle.

    Existing columns with the same names are replaced and all others are preserved. Only the kernel's inputs are
    sent to the Python workers.

    Args:
        kernel: Takes a list of UTF-8 texts (nulls become empty) and a list for each of ``extra_cols``, and returns
            one sequence per output field.
        output_schema: DDL schema of the new columns.
    """
    ship_library(df.sparkSession)
    struct = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), "text", chunk_bytes
        ):
            results = kernel(*(column.to_pylist() for column in chunk.columns))
            yield pa.StructArray.from_arrays(
                to_arrow_arrays(results, arrow_schema), fields=list(arrow_schema)
            )

    inputs = F.struct(
        to_utf8(text_col).alias("text"),
        *(col.alias(f"other_{i}") for i, col in enumerate(extra_cols)),
    )
    # Mark the UDF non-deterministic so that a downstream filter on a field cannot make Catalyst evaluate it twice.
    computed = apply_kernel.asNondeterministic()(inputs)
    temp_col = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_col, computed)
        .withColumns({n: F.col(temp_col)[n] for n in struct.names})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def to_arrow_arrays(fields: Fields, schema: pa.Schema) -> list[pa.Array]:
    """Convert lists, NumPy arrays or Arrow arrays to Arrow columns matching ``schema``."""
    values = ((fields[field.name], field.type) for field in schema)
    return [
        value.cast(dtype) if isinstance(value, pa.Array) else pa.array(value, dtype)
        for value, dtype in values
    ]


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build a :data:`SPANS_TYPE` column from spans that are sorted by ``row_ids``."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        np.bincount(row_ids, minlength=num_rows),
    )


def split_around_spans(text: bytes, spans: Sequence[Mapping[str, int]]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after the sorted byte spans."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]
