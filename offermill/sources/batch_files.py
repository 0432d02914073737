"""Batch files: headerless UTF-8 CSV with eight offer fields and a `{a,b}` picture list."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from offermill.functions.pictures import (
    to_array_literal,
    is_array_literal,
    parse_array_literal,
)
from offermill.functions.sql import regex_full_match
from offermill.operators.distribution import with_column_no_pushdown
from offermill.schemas import BATCH_RECORD, OFFER_FIELDS, OFFSETS
from offermill.session import create_empty_df
from offermill.sources.record_framing import (
    FIELD_PATTERN,
    frame_records,
    read_numbered_lines,
)
from offermill.workspace import resolve_hadoop_path, rename

_N_FIELDS = len(OFFER_FIELDS) + 1
_RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{_N_FIELDS - 1}}}"
_PENDING_OFFSETS_PATH = "_notes/offsets"


def write_batch_csv(offers_df: DataFrame, folder: str) -> None:
    """Write whole batches to `<folder>/batch_id=<n>/` as CSV, preserving all text verbatim.

    Each batch is staged and then renamed into place, so readers never see a partial batch.
    Existing batches are left unchanged, which makes retries idempotent.
    """
    spark = offers_df.sparkSession
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    records_df = offers_df.selectExpr(
        "batch_id", *OFFER_FIELDS, f"{to_array_literal('image_paths')} AS image_literal"
    )
    # Readers strip a file's leading byte order mark, so quote any record that starts with one.
    has_bom = expr(r"startswith(supplier_id, '\uFEFF')")
    _append_csv(
        records_df.filter(~has_bom.eqNullSafe(True)), staging_dir, quote_all=False
    )
    if not records_df.filter(has_bom).isEmpty():
        _append_csv(records_df.filter(has_bom), staging_dir, quote_all=True)
    filesystem, staging_path = resolve_hadoop_path(spark, staging_dir)
    for name in (
        status.getPath().getName() for status in filesystem.listStatus(staging_path)
    ):
        if not filesystem.exists(resolve_hadoop_path(spark, f"{folder}/{name}")[1]):
            rename(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    filesystem.delete(staging_path, True)


def _append_csv(records_df: DataFrame, folder: str, quote_all: bool) -> None:
    records_df.write.partitionBy("batch_id").csv(
        folder,
        mode="append",
        quoteAll=quote_all,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        escape='"',
        lineSep="\n",
    )


def write_pending_offsets(offsets_df: DataFrame, folder: str) -> None:
    """Save offsets alongside the written batches, to be committed once the batches are loaded."""
    offsets_df.write.parquet(f"{folder}/{_PENDING_OFFSETS_PATH}", mode="append")


def read_pending_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the offsets saved by `write_pending_offsets`; empty for externally produced files."""
    filesystem, path = resolve_hadoop_path(spark, f"{folder}/{_PENDING_OFFSETS_PATH}")
    if not filesystem.exists(path):
        return create_empty_df(spark, OFFSETS)
    return spark.read.schema(OFFSETS).parquet(path.toString()).distinct()


def read_batch_csv(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Read the files in `<folder>/batch_id=<n>/` and parse their records with `parse_batch_lines`.

    Each record includes its `file_name`, first `line_no` and `n_lines`. A line that neither is nor
    starts a valid record is marked `malformed` without affecting other lines. By default, records
    end in LF or CRLF; if `line_sep` is CRLF, a bare LF is part of the line.
    """
    csv_text = (
        r"regexp_replace(csv_text, r'\r\z', '')" if line_sep == "\n" else "csv_text"
    )
    csv_text = expr(rf"IF(endswith(csv_text, '\r'), {csv_text}, csv_text)")

    def parse_records(records_df: DataFrame) -> DataFrame:
        return parse_batch_lines(records_df.withColumn("csv_text", csv_text))

    lines_df = read_numbered_lines(spark, folder, line_sep)
    return parse_records(
        frame_records(
            lines_df,
            line_sep,
            _N_FIELDS,
            lambda df: parse_records(df).filter("status = 'ok'"),
        )
    )


def parse_batch_lines(lines_df: DataFrame) -> DataFrame:
    """Split each `csv_text` record into the fields of `BATCH_RECORD`; add `status`, `image_paths`.

    A valid record has nine well-formed fields, the last being a picture list or empty. Any other
    is marked `malformed` and gets null fields. Parsing uses regexes because `from_csv` repairs
    stray quotes, and after certain characters returns the fields of an adjacent row.
    """
    raw_fields_sql = f"regexp_extract_all(concat(csv_text, ','), r'({FIELD_PATTERN}),')"
    unquote_sql = """CASE
        WHEN raw IN ('', '""') THEN NULL
        WHEN startswith(raw, '"') THEN replace(substr(raw, 2, length(raw) - 2), '""', '"')
        ELSE raw END"""
    fields_sql = f"IF({regex_full_match('csv_text', _RECORD_PATTERN)}, transform({raw_fields_sql}, raw -> {unquote_sql}), NULL)"
    return _fields_to_columns(with_column_no_pushdown(lines_df, "fields", fields_sql))


def _fields_to_columns(records_df: DataFrame) -> DataFrame:
    image_literal = f"fields[{_N_FIELDS - 1}]"
    is_valid = (
        f"fields IS NOT NULL AND coalesce({is_array_literal(image_literal)}, true)"
    )
    column_names = StructType.fromDDL(BATCH_RECORD).names
    return records_df.withColumn(
        "fields", expr(f"IF({is_valid}, fields, NULL)")
    ).selectExpr(
        "* EXCEPT (fields)",
        "IF(fields IS NULL, 'malformed', 'ok') AS status",
        *[f"fields[{index}] AS {name}" for index, name in enumerate(column_names)],
        f"{parse_array_literal(image_literal)} AS image_paths",
    )
