"""Deduplicate lines, such as menus and notices, that already appear in an earlier document.

Lines are compared after trimming whitespace and lowercasing A to Z. Only their hashes are grouped
and joined, with map-side aggregation first, so a line that appears in a third of the corpus costs
no more than any other. Only built-in Spark expressions are used.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from offermill.llm.frames import digest, lower_ascii, unique_column_name, text_or_empty
from offermill.llm.id_ranges import compute_id_boundaries, doc_id_nulls_last
from offermill.llm.line_runs import LineRunStore
from offermill.workspace import checkpointed, new_folder_path

MIN_LINE_CHARS = 10
_WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, n_batches: int = 4
) -> DataFrame:
    """Keep each line only in the document with the smallest `doc_id` that contains it.

    Replaces `text` with the remaining lines, and adds `n_lines` (the original count) and
    `n_dropped`. Lines shorter than `min_chars` code points are always kept, as are repeats within
    the first document containing the line. The corpus is processed through a new `LineRunStore` in
    `n_batches` id ranges; batching does not affect the result.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count
    as one document, as do rows with a null id, which sort last.
    """
    store = LineRunStore(
        docs.sparkSession, new_folder_path(docs.sparkSession, "line-runs")
    )
    lines = checkpointed(_hash_lines(docs, min_chars))
    first_occurrences = lines.select("line_hash", "doc_id").limit(0)
    for batch_id, (lower, upper) in enumerate(
        pairwise([None, *compute_id_boundaries(docs, n_batches)])
    ):
        batch = lines.filter(col("doc_id") <= upper)
        if lower is not None:
            batch = batch.filter(col("doc_id") > lower)
        first_occurrences = first_occurrences.union(store.admit(batch, batch_id))
    return _remove_duplicate_lines(docs, lines, first_occurrences)


def dedup_batch(
    docs: DataFrame, store: LineRunStore, batch_id: int, min_chars: int = MIN_LINE_CHARS
) -> DataFrame:
    """Deduplicate one batch like `dedup_lines`, also removing lines seen in earlier batches.

    Replaying a batch is idempotent, so this can be called from `foreachBatch`.
    """
    lines = checkpointed(_hash_lines(docs, min_chars))
    return _remove_duplicate_lines(docs, lines, store.admit(lines, batch_id))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash trimmed lines of at least `min_chars`. `version` distinguishes texts sharing an id."""
    texts = docs.select(
        doc_id_nulls_last().alias("doc_id"), xxhash64("text").alias("version"), "text"
    )
    lines = texts.select("doc_id", "version", posexplode(split("text", "\n")))
    trimmed = lines.withColumn("col", btrim("col", lit(_WHITE_SPACE)))
    return trimmed.filter(length("col") >= min_chars).select(
        "doc_id",
        "version",
        col("pos").alias("line_no"),
        digest(lower_ascii(col("col"))).alias("line_hash"),
    )


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Remove from `docs` the `lines` whose (`line_hash`, `doc_id`) is not in `first_occurrences`."""
    dup_col = unique_column_name(docs, "_loss")
    lines_col = unique_column_name(docs, "_lines")
    # Use a struct join key so Spark cannot partition by the hash alone, which would cause skew.
    join_key = struct("line_hash", "doc_id").alias("holding")
    duplicates = (
        lines.select(join_key, "version", "line_no")
        .join(first_occurrences.select(join_key), "holding", "left_anti")
        .groupBy("holding.doc_id", "version")
        .agg(collect_set("line_no").alias("line_nos"))
        .select(struct("*").alias(dup_col))
    )
    is_same_doc = (col(dup_col).doc_id == doc_id_nulls_last()) & (
        col(dup_col).version == xxhash64("text")
    )
    dropped_line_nos = col(dup_col).line_nos
    kept_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_line_nos
    )
    deduped_text = array_join(
        transform(kept_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    return (
        # Use a hash join to avoid sorting the texts.
        docs.join(duplicates.hint("shuffle_hash"), is_same_doc, "left")
        .withColumn(lines_col, split(text_or_empty(), "\n"))
        .withColumns(
            {
                "text": when(dropped_line_nos.isNull(), col("text")).otherwise(
                    deduped_text
                ),
                "n_lines": size(lines_col).cast("long"),
                "n_dropped": coalesce(array_size(dropped_line_nos), lit(0)).cast(
                    "long"
                ),
            }
        )
        .drop(dup_col, lines_col)
    )
