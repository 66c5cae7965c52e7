"""Parse and normalize user-entered, comma-separated symbol lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    regexp_replace,
    split,
    transform,
    upper,
)

# Leading and trailing whitespace, matching the characters that Python's ``str.strip`` removes.
_PADDING_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def parse_symbol_setting(setting: str) -> list[str]:
    """Parse a comma-separated setting into distinct, trimmed, uppercase symbols, dropping empty entries."""
    entries = (entry.strip().upper() for entry in setting.split(","))
    return list(dict.fromkeys(filter(None, entries)))


def clean_symbol(symbol: Column) -> Column:
    """Trim and uppercase a symbol to match the watchlist format."""
    return upper(regexp_replace(symbol, _PADDING_PATTERN, ""))


def parse_symbol_list(symbols_col: str) -> Column:
    """Parse a column using the same rules as :func:`parse_symbol_setting`, preserving first-occurrence order."""
    return array_distinct(
        array_remove(transform(split(symbols_col, ","), clean_symbol), "")
    )
