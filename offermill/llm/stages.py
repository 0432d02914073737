"""Corpus operators as pipeline stages: each takes documents and returns the next stage's input.

Every stage except `tokenize` returns exactly its input columns, even if their names collide with
an operator's output columns. Stages that modify the text recompute `n_chars` if that column is
present.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from offermill.llm.byte_bpe import ByteBpe, with_round_trip_checks
from offermill.llm.decontamination import find_contamination, remove_contamination
from offermill.llm.language_id import fit_language_identifier, identify_languages
from offermill.llm.line_dedup import dedup_lines
from offermill.llm.near_dedup import drop_near_duplicates
from offermill.llm.queries import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that score at least `MIN_LANGUAGE_SCORE` for a language found in `lang`.

    Null texts and texts without letters are dropped. If no row has a `lang` to train on, all rows
    are dropped. The `lang` column is left unchanged, including nulls.
    """
    identifier = fit_language_identifier(docs)
    is_identified = col("score") >= MIN_LANGUAGE_SCORE
    return _apply_text_operator(
        docs, lambda df: identify_languages(df, identifier).filter(is_identified)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and drop documents left blank as a result."""
    should_keep = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    return _update_char_counts(
        _apply_text_operator(docs, lambda df: dedup_lines(df).filter(should_keep))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages matching the benchmark in `data_dir`; drop mostly contaminated documents."""
    items = read_table(spark, data_dir, "benchmark")
    return _update_char_counts(
        _apply_text_operator(
            docs, lambda df: remove_contamination(find_contamination(df, items))
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id` and the `with_round_trip_checks` columns; null or empty text has no tokens."""
    return with_round_trip_checks(
        docs.select("doc_id", "text"), ByteBpe.from_rank_file()
    ).drop("text")


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an operator with the passthrough columns in a struct so it cannot overwrite them."""
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    row_struct = struct("*").dropFields("text").alias("row")
    result = operator(docs.select("doc_id", "text", row_struct))
    return result.select(
        [
            col("row")[name].alias(name) if name in passthrough_cols else name
            for name in docs.columns
        ]
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(n_chars, "n_chars"))
