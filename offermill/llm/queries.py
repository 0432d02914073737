"""Queries that run each corpus operator on a directory of Parquet tables and summarize each row.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id,
text) and `pages` (page_id, url, html). One fold of the documents, flagged `held_out`, is excluded
from each model's training so that it can be used for evaluation.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from offermill.llm.byte_bpe import ByteBpe, with_round_trip_checks
from offermill.llm.decontamination import find_contamination
from offermill.llm.frames import text_or_empty
from offermill.llm.language_id import fit_language_identifier, identify_languages
from offermill.llm.language_model import fit_language_model, score_documents
from offermill.llm.line_dedup import dedup_lines
from offermill.llm.near_dedup import classify_near_duplicates
from offermill.llm.quality import fit_quality_classifier, score_quality
from offermill.llm.sharding import assign_shards
from offermill.llm.url_filter import ALLOW, BLOCK, apply_url_rules, extract_page_aliases

N_SHARDS = 40
QUALITY_THRESHOLD = 0.3
# The crawl policy, as (host, path, verdict) rules.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    identifier = fit_language_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(7, 2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model, keep=("doc_id", "held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `N_SHARDS` shards of nearly equal byte size and add a text checksum."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = with_round_trip_checks(
        read_table(spark, data_dir, "documents"), ByteBpe.from_rank_file()
    )
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four of five labeled folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(5, 0).alias("held_out")
    )
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    classifier = fit_quality_classifier(docs, labels.filter(~in_fold(5, 0)))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, classifier).select(
        "doc_id", "held_out", "score", predicted
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest `doc_id`."""
    docs = read_table(spark, data_dir, "documents")
    return classify_near_duplicates(docs).select("doc_id", "class_id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines duplicated from earlier documents and hash the remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page, propagating blocks through the pages' alias links."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    verdicts = apply_url_rules(pages, rules, extract_page_aliases(pages))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")
