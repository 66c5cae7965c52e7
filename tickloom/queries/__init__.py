"""Built-in queries. Each takes ``(spark, data_dir)``, reads tables from that directory and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the data read back
from it. Queries that can be expressed in plain SQL have a ``.sql`` file of the same name in their package;
see :mod:`tickloom.queries.definitions`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    alerts,
    estimates,
    ingest,
    maintenance,
    metrics,
    prices,
    quality,
    serving,
    streams,
    vendor,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (
        ingest,
        vendor,
        metrics,
        alerts,
        serving,
        prices,
        quality,
        maintenance,
        streams,
        estimates,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
