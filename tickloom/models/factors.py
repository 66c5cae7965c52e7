"""Factor model of minute returns, using PCA on the symbol correlation matrix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, sqrt, var_pop

from tickloom.operators.bars import minute_returns
from tickloom.plans.eigen import leading_components
from tickloom.plans.scratch import checkpoint_frame
from tickloom.schemas import DOUBLE, INT, STRING, build_schema

_LOADINGS_SCHEMA = build_schema(
    symbol=STRING, factor_no=INT, loading=DOUBLE, explained_share=DOUBLE
)


def return_factors(ticks: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each symbol's loadings on the leading factors and each factor's explained variance ratio.

    Missing returns are treated as 0. Neither the dense return matrix nor the correlation matrix is materialised:
    only observed returns are stored, so this scales to any number of symbols and minutes.
    """
    log_return = col("log_return")
    symbol_window = Window.partitionBy("symbol")
    moments = {
        "seen": count("*"),
        "total": F.sum(log_return),
        "variance": var_pop(log_return),
    }
    returns = checkpoint_frame(
        minute_returns(ticks).withColumns(
            {name: expr.over(symbol_window) for name, expr in moments.items()}
        )
    )
    minutes = returns.select("window_start").distinct()
    minute_count = minutes.count()

    return_count = col("seen")
    return_sum = col("total")
    # L2 norm of the symbol's zero-filled, mean-centred return series.
    norm = sqrt(
        return_count * col("variance")
        + return_sum
        * return_sum
        * (minute_count - return_count)
        / (return_count * minute_count)
    )
    normalised = returns.filter(norm > 0).select(
        "symbol",
        "window_start",
        (log_return / norm).alias("value"),
        (return_sum / norm / minute_count).alias("mean"),
    )
    symbol_means = normalised.groupBy("symbol").agg(F.max("mean").alias("mean"))
    symbol_count = symbol_means.count()
    if symbol_count == 0:
        return ticks.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    entries = normalised.withColumnsRenamed({"window_start": "row", "symbol": "column"})
    eigenvalues, eigenvectors = leading_components(
        entries, symbol_means.toDF("column", "mean"), minute_count, num_factors
    )
    variance_ratios = lit((eigenvalues / symbol_count).tolist())
    loadings = eigenvectors.select(
        "column", posexplode("weights").alias("place", "loading")
    )
    return loadings.select(
        "column", col("place") + 1, "loading", variance_ratios[col("place")]
    ).toDF(*_LOADINGS_SCHEMA.names)
