"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.plans.scratch import checkpoint_frame
from tickloom.schemas import BINARY, STRING
from tickloom.session import get_shuffle_partitions

MAX_BROADCAST_SETTING = "spark.tickloom.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST = 64 * 2**20
_MAX_SALTS = 4096
_SAMPLES_PER_TASK = 100


def look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Perform a skew-tolerant ``inner``, ``left`` or ``left_semi`` join.

    The lookup table is checkpointed and sized first. If small enough it is broadcast, which avoids shuffling
    ``df``. Otherwise skewed keys are salted, and only those keys are replicated in the lookup table.

    Args:
        spread_by: The column of ``df`` to derive the salt from; it should vary among rows with the same key.
    """
    lookup = checkpoint_frame(lookup)
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, spread_by)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join like :func:`look_up`, but without a broadcast hint on the lookup table. Scans ``df`` three times.

    Use this for narrow rows and a lookup table that grows with the input: narrow rows are cheap to shuffle, while
    a hash table of them takes several times their size.
    """
    salt_counts = broadcast(_estimate_skewed_key_salts(df, keys))
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(salt_counts, list(keys), "left").withColumn(
        "_salt", pmod(F.hash(spread_by), num_salts)
    )
    replicated = lookup.join(salt_counts, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the key hashes of ``keys_df`` if they can be broadcast; otherwise return ``df`` unchanged.

    This is only an optimisation: downstream logic must give the same result if non-matching rows remain.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashed_keys = checkpoint_frame(keys_df.select(key_hash.alias("_wanted")))
    if not _fits_broadcast(hashed_keys):
        return df
    return df.join(broadcast(hashed_keys), key_hash == col("_wanted"), "left_semi")


def anti_join_aggregate(
    aggregated: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``aggregated`` whose key does not occur in ``exclusions``.

    Catalyst would push a plain anti-join below the aggregate, shuffling all rows of a skewed key to one task.
    """
    excluded_keys = (
        exclusions.select(*keys).distinct().withColumn("_is_known", lit(True))
    )
    return (
        aggregated.join(excluded_keys, list(keys), "left")
        .filter(col("_is_known").isNull())
        .drop("_is_known")
    )


def _fits_broadcast(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST))
    )
    (estimated_bytes,) = df.agg(F.sum(_estimate_row_bytes(df, df.schema))).first()
    return (estimated_bytes or 0) <= max_bytes


def _estimate_row_bytes(row: DataFrame | Column, schema: StructType) -> Column:
    """Estimate an array-free row's size in memory: 8 bytes per field, 8 of overhead, plus strings, bytes and structs."""
    string_sizes = (
        coalesce(octet_length(row[f.name]), lit(0))
        for f in schema
        if f.dataType in (STRING, BINARY)
    )
    struct_sizes = (
        _estimate_row_bytes(row[f.name], f.dataType)
        for f in schema
        if isinstance(f.dataType, StructType)
    )
    return sum([*string_sizes, *struct_sizes], lit(8 * (len(schema) + 1)))


def _estimate_skewed_key_salts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample ``df`` to find the keys that exceed one task's share of rows, and the number of salts each needs.

    The result is bounded because there cannot be more skewed keys than tasks.
    """
    num_tasks = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    fraction = min(num_tasks * _SAMPLES_PER_TASK / max(df.count(), 1), 1.0)
    num_salts = ceil(count("*") / _SAMPLES_PER_TASK).cast("int")
    salt_counts = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(num_salts.alias("_salts"))
    )
    return checkpoint_frame(salt_counts.filter(col("_salts") > 1))
