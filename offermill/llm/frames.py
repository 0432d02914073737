"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from offermill.llm.arrays import CHUNK_BYTES, chunks

_UNIFORM_RESOLUTION = 1 << 53


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_name = unique_column_name(df, "_result")
    df = df.withColumn(temp_name, struct_column)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def make_arrow_udf(function: Callable, schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so filters on its result don't re-evaluate it."""
    return arrow_udf(function, schema).asNondeterministic()


def make_chunked_udf(
    function: Callable[[pa.Array], pa.Array], schema: str, chunk_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create a single-column UDF with `make_arrow_udf` that processes `chunks` of bounded size."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, chunks(batch, chunk_size))

    return make_arrow_udf(map_chunks, schema)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # `lower` is far faster than `translate`, but would also change non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def digest(text: Column) -> Column:
    """Hash text to a 128-bit join key, wide enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(text, 256), 1, 32))


def hash_uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1) for deterministic sampling."""
    return pmod(xxhash64(*columns), lit(_UNIFORM_RESOLUTION)) / _UNIFORM_RESOLUTION
