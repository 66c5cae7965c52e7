"""Optimisation barriers that prevent expensive expressions from being evaluated more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression, so filtering
    on a parsed field parses the document again. It cannot push a filter below the generator that
    produces the column, and the generator used here yields exactly one row per input row.
    """
    packed = df.withColumn(
        "_once", struct(*(expr.alias(name) for name, expr in columns.items()))
    )
    passthrough_cols = [name for name in df.columns if name not in columns]
    return packed.select(*passthrough_cols, inline(array("_once")))
