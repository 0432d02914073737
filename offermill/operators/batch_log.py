"""Metrics and metadata for ingest runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns, sorted_string_agg
from offermill.operators.suppliers import flag_new_suppliers

_COUNTERS = (
    "n_messages",
    "items_count",
    "n_suppliers",
    "new_suppliers_count",
    "new_images_count",
)


def compute_batch_metrics(
    validated_messages: DataFrame,
    new_images: DataFrame,
    partitions: DataFrame,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Return one log row per batch in `validated_messages`, plus one per empty run in `runs`.

    A supplier counts as new in the first batch it appears in, unless it is already in `partitions`.
    `new_images` is the output of `find_new_image_names`. `action` is `skip` if there were no
    messages, `commit_only` if none were accepted, and `load` otherwise.
    """
    supplier_counts = (
        validated_messages.selectExpr(
            "batch_id", "IF(verdict = 'accepted', supplier_id, NULL) AS supplier_id"
        )
        .groupBy("batch_id", "supplier_id")
        .agg(*to_columns("count(*) AS n_messages", "count(supplier_id) AS items_count"))
    )
    metrics = flag_new_suppliers(supplier_counts, partitions).selectExpr(
        "batch_id",
        "n_messages",
        "items_count",
        "int(supplier_id IS NOT NULL) AS n_suppliers",
        "int(supplier_id IS NOT NULL AND is_new) AS new_suppliers_count",
    )
    image_metrics = new_images.selectExpr(
        "first_batch_id AS batch_id", "1 AS new_images_count"
    )
    metrics = metrics.unionByName(image_metrics, allowMissingColumns=True)
    if runs is not None:
        metrics = metrics.unionByName(runs.select("batch_id"), allowMissingColumns=True)
    totals = metrics.groupBy("batch_id").agg(
        *to_columns(*[f"coalesce(sum({name}), 0) AS {name}" for name in _COUNTERS])
    )
    return totals.selectExpr(
        "*",
        """CASE WHEN n_messages = 0 THEN 'skip' WHEN items_count = 0 THEN 'commit_only'
            ELSE 'load' END AS action""",
    )


def merge_batch_metadata(chunks: DataFrame) -> DataFrame:
    """Merge chunk metadata per run: sum counters, union supplier sets and keep maximum offsets.

    Arrays are exploded and deduplicated before being collected, so a run with many chunks is
    distributed across tasks and only its distinct ids reach the final aggregation.
    """
    counters = (
        chunks.distinct()
        .groupBy("run_id")
        .agg(
            *to_columns(
                "count(*) AS n_chunks",
                "sum(items_count) AS items_count",
                "sum(new_images_count) AS new_images_count",
            )
        )
    )
    batch_suppliers = chunks.selectExpr(
        "run_id", "explode(batch_suppliers) AS id", "false AS is_new"
    )
    new_suppliers = chunks.selectExpr(
        "run_id", "explode(new_suppliers) AS id", "true AS is_new"
    )
    suppliers = (
        batch_suppliers.union(new_suppliers)
        .distinct()
        .groupBy("run_id")
        .agg(
            *to_columns(
                f"{sorted_string_agg('IF(is_new, NULL, id)', 'string(it)', ',')} AS batch_suppliers",
                f"{sorted_string_agg('IF(is_new, id, NULL)', 'string(it)', ',')} AS new_suppliers",
                "count(IF(is_new, id, NULL)) AS new_suppliers_count",
            )
        )
    )
    offsets_expr = sorted_string_agg(
        "struct(topic, partition_no, next_offset)",
        "concat(it.topic, ':', it.partition_no, '=', it.next_offset)",
        ",",
    )
    offsets = (
        chunks.selectExpr("run_id", "explode(next_offsets) AS entry")
        .selectExpr("run_id", "entry.*")
        .dropna()
        .groupBy("run_id", "topic", "partition_no")
        .agg(expr("max(next_offset) AS next_offset"))
        .groupBy("run_id")
        .agg(expr(f"{offsets_expr} AS next_offsets"))
    )
    merged = counters.join(suppliers, "run_id", "left").join(offsets, "run_id", "left")
    return merged.fillna(0).fillna("")
