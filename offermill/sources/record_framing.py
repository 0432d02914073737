"""Detect CSV record boundaries in files that are read in parallel and may be corrupt.

A line with an even number of quotes is a single-line record. One with an odd number can only extend
to the next such line. If that span is not a valid record, its first line becomes its own record and
parsing resumes at the second, so an unterminated quote never consumes the records after it.

Line numbers are derived from each file's per-block line counts. Only lines that belong to multiline
records are grouped together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr

from offermill.functions.sql import to_columns, regex_full_match
from offermill.operators.distribution import AdaptiveLookup, with_row_number, skew_join
from offermill.workspace import checkpointed

# A field is either quoted with inner quotes doubled, or has no commas, quotes or line breaks.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
_FILE_KEY = ("batch_id", "file_name")
_LINE_KEY = (*_FILE_KEY, "line_no")
_LINES_PER_ARRAY = 4096


def read_numbered_lines(spark: SparkSession, folder: str, line_sep: str) -> DataFrame:
    """Read `<folder>/batch_id=<n>/` into rows of `batch_id`, `file_name`, `line_no` and `line`."""
    raw_df = spark.read.text(folder, lineSep=line_sep)
    batch_id_sql = "batch_id" if "batch_id" in raw_df.columns else "NULL"
    lines_df = checkpointed(
        raw_df.selectExpr(
            f"bigint({batch_id_sql}) AS batch_id",
            "_metadata.file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS id",
            "value AS line",
        )
    )
    running_total_sql = "sum(n) OVER (PARTITION BY batch_id, file_name ORDER BY block)"
    block_offsets = AdaptiveLookup(
        lines_df.groupBy(*_FILE_KEY, "block")
        .agg(*to_columns("max(id) AS last_id", "count(*) AS n"))
        .selectExpr(*_FILE_KEY, "block", f"{running_total_sql} - last_id AS shift")
    )
    if not block_offsets.table.filter("batch_id IS NULL").isEmpty():
        raise ValueError(
            f"the files in {folder} must lie in subfolders named batch_id=<n>"
        )
    joined_df = block_offsets.join_to(lines_df, [*_FILE_KEY, "block"])
    return joined_df.selectExpr(*_FILE_KEY, "id + shift AS line_no", "line")


def frame_records(
    lines_df: DataFrame,
    line_sep: str,
    n_fields: int,
    filter_valid: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Group the output of `read_numbered_lines` into records.

    Each record has its first `line_no`, `n_lines` and `csv_text`. Every line belongs to exactly one
    record. `filter_valid` keeps the rows whose `csv_text` is valid.
    """
    valid_df = filter_valid(
        _concat_span_lines(
            lines_df, _find_candidate_spans(lines_df, n_fields), line_sep, n_fields
        )
    )
    multiline_df = _drop_overlapping_records(
        checkpointed(valid_df.select("span", *_LINE_KEY, "n_lines", "csv_text"))
    )
    single_line_df = AdaptiveLookup(
        _explode_spans(multiline_df).select(*_LINE_KEY)
    ).join_to(lines_df, _LINE_KEY, "left_anti")
    return single_line_df.selectExpr(
        *_LINE_KEY, "1L AS n_lines", "line AS csv_text"
    ).unionByName(multiline_df.drop("span"))


def _count_delimiters(line_sql: str, n_fields: int) -> str:
    """Build SQL that counts field delimiters, giving `n_fields` (too many) for a malformed line."""
    is_well_formed = regex_full_match(
        line_sql, rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{n_fields - 1}}}\r?"
    )
    return rf"IF({is_well_formed}, regexp_count(concat({line_sql}, ','), r'{FIELD_PATTERN}\r?,') - 1, {n_fields})"


def _find_candidate_spans(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Pair successive lines with unbalanced quotes where they could start and end a record."""
    unbalanced_df = lines_df.filter(
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
    )
    unbalanced_df = unbalanced_df.selectExpr(
        *_LINE_KEY,
        _count_delimiters("""concat(line, '"')""", n_fields) + " AS as_first",
        _count_delimiters("""concat('"', line)""", n_fields) + " AS as_last",
    )
    unbalanced_df = with_row_number(unbalanced_df, _LINE_KEY).withColumnRenamed(
        "row_no", "span"
    )
    span_ends_df = unbalanced_df.selectExpr(
        "span - 1 AS span", *_FILE_KEY, "line_no AS last_line", "as_last"
    )
    return (
        unbalanced_df.drop("as_last")
        .join(span_ends_df, ["span", *_FILE_KEY])
        .filter(f"as_first + as_last < {n_fields}")
        .selectExpr("span", *_LINE_KEY, "last_line - line_no + 1 AS n_lines")
    )


def _explode_spans(spans_df: DataFrame) -> DataFrame:
    """Explode each span into one row per line, in chunks to limit array size."""
    chunk_size = _LINES_PER_ARRAY
    return (
        spans_df.select("span", *_LINE_KEY, "n_lines")
        .selectExpr("*", f"explode(sequence(0, n_lines - 1, {chunk_size})) AS a")
        .selectExpr(
            "*", f"explode(sequence(a, least(a + {chunk_size}, n_lines) - 1)) AS place"
        )
        .selectExpr(
            "span", *_FILE_KEY, "line_no + place AS line_no", "place", "n_lines"
        )
    )


def _concat_span_lines(
    lines_df: DataFrame, spans_df: DataFrame, line_sep: str, n_fields: int
) -> DataFrame:
    """Concatenate the lines of each span that has `n_fields` fields, counted line by line."""
    span_lines_df = checkpointed(
        AdaptiveLookup(_explode_spans(spans_df)).join_to(lines_df, _LINE_KEY)
    )
    balanced_line_sql = (
        """concat(IF(place > 0, '"', ''), line, IF(place < n_lines - 1, '"', ''))"""
    )
    field_counts_df = span_lines_df.groupBy("span").agg(
        expr(f"sum({_count_delimiters(balanced_line_sql, n_fields)}) + 1 AS n_fields")
    )
    sorted_lines = expr("sort_array(collect_list(struct(place, line))).line")
    return (
        skew_join(
            span_lines_df, field_counts_df.filter(f"n_fields = {n_fields}"), ["span"]
        )
        .groupBy("span", *_FILE_KEY, "n_lines")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, line_sep).alias("csv_text"),
        )
    )


def _drop_overlapping_records(records_df: DataFrame) -> DataFrame:
    """Keep alternate records in an overlapping chain, as a line cannot belong to two records."""
    spans_df = records_df.select("span")
    if spans_df.join(spans_df.selectExpr("span + 1 AS span"), "span").isEmpty():
        return records_df
    chains_df = with_row_number(spans_df, ["span"]).selectExpr(
        "span", "span - row_no AS chain"
    )
    chain_starts_df = chains_df.groupBy("chain").agg(expr("min(span) AS head"))
    non_overlapping_df = skew_join(chains_df, chain_starts_df, ["chain"]).filter(
        "(span - head) % 2 = 0"
    )
    return records_df.join(non_overlapping_df, "span", "left_semi")
