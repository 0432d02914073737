"""Building blocks for SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL strings to Columns for DataFrame methods that require them, such as `agg`."""
    return [F.expr(expr) for expr in exprs]


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether `text` fully matches a regular expression."""
    return f"({text} RLIKE r'^(?:{pattern})\\z')"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the columns. Structs compare lexicographically in field order."""
    return f"struct({', '.join(columns)})"


def sorted_string_agg(value: str, label: str, separator: str) -> str:
    """Collect and sort non-null values, map each to `label` (an expression over `it`), and join."""
    return f"array_join(transform(sort_array(collect_list({value})), it -> {label}), '{separator}')"


def set_fingerprint(value: str) -> str:
    """Aggregate a set of distinct values into a 128-bit fingerprint without collecting them."""
    return f"struct(bit_xor(xxhash64(1, {value})), bit_xor(xxhash64(2, {value})))"
