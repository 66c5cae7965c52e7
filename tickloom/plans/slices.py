"""Window functions over skewed groups that are too large for one task.

``Window.partitionBy("symbol")`` sends all rows of a symbol to one task, and one symbol, one minute or
one duplicated tick may account for a third of a table. :class:`Slices` samples the table, splits each
oversized group into contiguous slices along its sort order, and runs the window per slice. Results
remain exact across slice boundaries:

* :meth:`Slices.running` merges the other slices' partial aggregates into a running sum, minimum or maximum;
* :meth:`Slices.with_neighbours` replicates the rows near a boundary into the adjacent slice.

Sampling affects only the boundaries, never a result. The boundaries are fixed before the main job
starts, so a retried task assigns every row to the same slice. Their number is bounded by the shuffle
partition count rather than the data size, which makes the broadcasts here safe.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from tickloom.plans.barriers import compute_once
from tickloom.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
GLOBAL_GROUP_COLUMN = "_group"
MIN_ROWS_SETTING = "spark.tickloom.minSliceRows"

_DEFAULT_MIN_ROWS = 25_000
_SLICES_PER_TASK = 8
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 64


class Span(Enum):
    """The window frame of a :class:`Fold`, relative to the current row."""

    UP_TO = "earlier rows, the row and its ties"
    BEFORE = "earlier rows only"
    ONWARD = "the row, its ties and later rows"


@dataclass(frozen=True)
class Fold:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    span: Span = Span.UP_TO

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.aggregate is F.sum:
            return coalesce(left + right, left, right)
        return {F.min: least, F.max: greatest}[self.aggregate](left, right)


def with_global_group(rows: DataFrame, source_column: str) -> DataFrame:
    """Add the grouping key ``GLOBAL_GROUP_COLUMN``, which is 0 in every row.

    It is derived from an arbitrary column because Catalyst would plan a join on a literal as a nested loop join.
    """
    return rows.withColumn(GLOBAL_GROUP_COLUMN, pmod(F.hash(source_column), lit(1)))


class Slices:
    """Range boundaries that split the large groups of a table along a sort order.

    Args:
        rows: The table to sample. Only its ``keys`` and ``order`` columns are read.
        keys: The grouping columns. Use :func:`with_global_group` to order a whole table.
        order: The ascending sort columns within a group.
        spread_ties_by: For a non-unique ``order``, a column that distinguishes tied rows, used to salt them.
        reach: For a unique ``order``, how many rows :meth:`with_neighbours` may look back or ahead.
        max_slices: The maximum number of slices for the whole table, for work whose cost grows with that number.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        spread_ties_by: str | None = None,
        reach: int = 0,
        max_slices: int = _MAX_SLICES,
    ):
        if reach and spread_ties_by:
            raise ValueError("Neighbours are only defined for an order without ties.")
        self._keys = list(keys)
        self._order = list(order)
        self._spread_ties_by = spread_ties_by
        self._reach = reach
        self._marks, self._most_marks = self._find_marks(rows, max_slices)

    @property
    def any_cut(self) -> bool:
        """Whether any group was large enough to be split."""
        return self._marks is not None

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice of a DataFrame returned by :meth:`assign`."""
        return Window.partitionBy(*self._keys, SLICE_COLUMN).orderBy(*self._order)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a slice ID that increases with the sort order and is null in unsplit groups."""
        if SLICE_COLUMN in rows.columns:
            return rows
        if not self.any_cut:
            return rows.withColumn(SLICE_COLUMN, lit(None).cast("int"))
        return self._locate(rows).drop("_marks", "_passed")

    def with_neighbours(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns that look at most ``reach`` rows away. ``rows`` must be the table that was sampled."""
        if not self.any_cut:
            return self.assign(rows).withColumns(dict(build_columns(self.window)))
        zone = col("_passed") % 3
        slice_offsets = (
            when(zone == 1, lit([0, 1]))
            .when(zone == 2, lit([0, -1]))
            .otherwise(lit([0]))
        )
        return (
            self._locate(rows)
            .select(*rows.columns, SLICE_COLUMN, explode(slice_offsets).alias("_shift"))
            .withColumn(SLICE_COLUMN, col(SLICE_COLUMN) + col("_shift"))
            .withColumns(dict(build_columns(self.window)))
            .filter(col("_shift") == 0)
            .drop("_shift")
        )

    def running(self, rows: DataFrame, **aggs: Fold) -> DataFrame:
        """Add one column per running aggregate, equivalent to running the window over each whole group."""
        if self._spread_ties_by and any(
            agg.span is Span.BEFORE for agg in aggs.values()
        ):
            raise ValueError("Span.BEFORE is only defined for an order without ties.")
        sliced_df = self.assign(rows)
        if not self.any_cut:
            group_window = Window.partitionBy(*self._keys, SLICE_COLUMN)
            return sliced_df.withColumns(
                {
                    name: agg.aggregate(agg.value).over(
                        self._frame(group_window, agg.span)
                    )
                    for name, agg in aggs.items()
                }
            )

        # Rows tied with a boundary get their entire result from the carry, so they can be salted across tasks.
        is_tied = self._is_tied_slice()
        salt = (
            when(is_tied, F.hash(self._spread_ties_by))
            if self._spread_ties_by
            else lit(0)
        )
        salted_window = Window.partitionBy(*self._keys, SLICE_COLUMN, "_salt")
        local_aggs = {
            f"_local_{name}": agg.aggregate(when(~is_tied, agg.value)).over(
                self._frame(salted_window, agg.span)
            )
            for name, agg in aggs.items()
        }
        totals = {
            name: agg.combine(col(f"_local_{name}"), col(f"_carry_{name}"))
            for name, agg in aggs.items()
        }
        return (
            sliced_df.withColumn("_salt", salt)
            .withColumns(local_aggs)
            .join(
                broadcast(self._carry(sliced_df, aggs)),
                [*self._keys, SLICE_COLUMN],
                "left",
            )
            .withColumns(totals)
            .select(*dict.fromkeys([*sliced_df.columns, *aggs]))
        )

    def _find_marks(
        self, rows: DataFrame, max_slices: int
    ) -> tuple[DataFrame | None, int]:
        """Return the sorted boundary markers of each split group, and the maximum marker count per group.

        Each boundary has one marker. With a ``reach`` it has another on each side, that many sampled rows
        away, so at least ``reach`` input rows lie between the boundary and either outer marker.
        """
        spark = rows.sparkSession
        row_count = rows.count()
        target_slices = min(
            _SLICES_PER_TASK * get_shuffle_partitions(spark), max_slices, _MAX_SLICES
        )
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
        rows_per_slice = max(
            row_count // target_slices + 1, min_rows, 2 * self._reach + 1
        )
        if row_count < 2 * rows_per_slice:
            return None, 0

        stride = min(max(_SAMPLES_PER_SLICE, 20 * self._reach), rows_per_slice)
        group_window = Window.partitionBy(*self._keys)
        sample_index = col("_place")
        nearest_boundary = F.round(sample_index / stride) * stride
        markers = (
            rows.select(*self._keys, *self._order)
            .sample(fraction=stride / rows_per_slice, seed=0)
            .withColumn(
                "_place", row_number().over(group_window.orderBy(*self._order)) - 1
            )
            .withColumn("_sampled", count("*").over(group_window))
            .filter(nearest_boundary.between(stride, col("_sampled") - stride))
            .filter(F.abs(sample_index - nearest_boundary).isin(0, self._reach))
            .groupBy(*self._keys)
            .agg(sort_array(collect_set(struct(*self._order))).alias("_marks"))
            .toArrow()
        )
        max_markers = max(map(len, markers["_marks"]), default=0)
        schema = rows.select(
            *self._keys, array(struct(*self._order)).alias("_marks")
        ).schema
        return (
            spark.createDataFrame(markers, schema) if max_markers else None
        ), max_markers

    def _locate(self, rows: DataFrame) -> DataFrame:
        """Count the markers at or before each row by binary search, and derive its slice ID from the count."""
        located_df = rows.join(broadcast(self._marks), self._keys, "left").select(
            *rows.columns, "_marks"
        )
        sort_key = struct(*self._order)
        marker_count = col("_passed")
        located_df = located_df.withColumn(
            "_passed", when(col("_marks").isNotNull(), 0)
        )
        for bit in reversed(range(self._most_marks.bit_length())):
            probe = marker_count + 2**bit
            located_df = located_df.withColumn(
                "_passed",
                when(get("_marks", probe - 1) <= sort_key, probe).otherwise(
                    marker_count
                ),
            )
        located_df = compute_once(located_df, _passed=marker_count)
        if self._reach:
            return located_df.withColumn(
                SLICE_COLUMN, ((marker_count + 1) / 3).cast("int")
            )
        if self._spread_ties_by:
            on_boundary = get("_marks", marker_count - 1).eqNullSafe(sort_key)
            return located_df.withColumn(
                SLICE_COLUMN, 2 * marker_count - on_boundary.cast("int")
            )
        return located_df.withColumn(SLICE_COLUMN, marker_count)

    def _is_tied_slice(self) -> Column:
        """Flag rows tied with a boundary. With a non-unique order, they form their own odd-numbered slice."""
        return (
            (col(SLICE_COLUMN) % 2).eqNullSafe(1)
            if self._spread_ties_by
            else lit(False)
        )

    def _frame(self, window: WindowSpec, span: Span) -> WindowSpec:
        ordered = window.orderBy(
            *map(desc if span is Span.ONWARD else asc, self._order)
        )
        if self._spread_ties_by:
            return ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return ordered.rowsBetween(
            Window.unboundedPreceding, -1 if span is Span.BEFORE else Window.currentRow
        )

    def _carry(self, sliced_df: DataFrame, aggs: Mapping[str, Fold]) -> DataFrame:
        """Return one row per slice of a split group, with the partial aggregates carried in from other slices."""
        carry_cols = []
        for name, agg in aggs.items():
            direction = desc if agg.span is Span.ONWARD else asc
            group_window = Window.partitionBy(*self._keys).orderBy(
                direction(SLICE_COLUMN)
            )
            partial = f"_part_{name}"
            prior = agg.aggregate(partial).over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            carry_cols.append(
                agg.combine(prior, when(self._is_tied_slice(), col(partial))).alias(
                    f"_carry_{name}"
                )
            )
        return (
            sliced_df.filter(col(SLICE_COLUMN).isNotNull())
            .groupBy(*self._keys, SLICE_COLUMN)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(f"_part_{name}")
                    for name, agg in aggs.items()
                )
            )
            .select(*self._keys, SLICE_COLUMN, *carry_cols)
        )
