"""Batch and streaming readers for the market tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.schemas import RESPONSE_SCHEMA, TABLE_SCHEMAS
from tickloom.sources.folders import Folder, escape_glob

# Approximate input size per core for each micro-batch when streaming a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from :data:`tickloom.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream that also picks up files added later."""
    return stream_files(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a directory or a single file. Micro-batches are sized to the cluster unless ``options`` set a limit."""
    if Folder(spark, path).is_file():
        # The file stream source rejects a plain file path but accepts a glob that matches only that file.
        parent, _, file_name = str(path).rpartition("/")
        path = f"{escape_glob(parent or '.')}/{{{escape_glob(file_name)}}}"
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            str(BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**options)
        .load(str(path))
    )


def read_responses(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
) -> DataFrame:
    """Read landed vendor responses stored as ``parquet`` or newline-delimited ``json``."""
    if streaming:
        return stream_files(spark, path, RESPONSE_SCHEMA, file_format)
    return spark.read.schema(RESPONSE_SCHEMA).format(file_format).load(str(path))
