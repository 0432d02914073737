"""Read-only audits of the image store against the mart and the index."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.pictures import IMAGE_NAME_PATTERN
from offermill.functions.sql import to_columns, sorted_string_agg, regex_full_match
from offermill.operators.distribution import skew_join
from offermill.operators.pictures import get_file_sizes, get_live_images, explode_images
from offermill.schemas import ITEM_KEY


def _flag_source_presence(**sources: DataFrame) -> DataFrame:
    """Flag the sources that contain each image name, using one shuffle instead of outer joins."""
    tagged = [
        df.selectExpr("image_name", f"{source_id} AS source")
        for source_id, df in enumerate(sources.values())
    ]
    flag_exprs = [
        f"bool_or(source = {source_id}) AS {flag}"
        for source_id, flag in enumerate(sources)
    ]
    return (
        reduce(DataFrame.union, tagged)
        .filter("image_name IS NOT NULL")
        .groupBy("image_name")
        .agg(*to_columns(*flag_exprs))
    )


def reconcile_images(mart: DataFrame, index: DataFrame, files: DataFrame) -> DataFrame:
    """Return the image names missing from at least one of the mart, index and store.

    `at_risk` flags live, stored images that an index-based cleanup would delete.
    """
    return (
        _flag_source_presence(
            in_mart=explode_images(mart), in_index=index, in_store=files
        )
        .filter("NOT (in_mart AND in_index AND in_store)")
        .selectExpr("*", "in_mart AND in_store AND NOT in_index AS at_risk")
    )


def find_dereferenced_images(
    mart_before: DataFrame, incoming: DataFrame, mart_after: DataFrame, files: DataFrame
) -> DataFrame:
    """Find images referenced by the pre-load mart or incoming rows but not by the post-load mart."""
    presence = _flag_source_presence(
        was_live=explode_images(mart_before),
        was_sent=explode_images(incoming),
        is_live=explode_images(mart_after),
    )
    return (
        presence.filter("NOT is_live")
        .join(get_file_sizes(files), "image_name", "left")
        .selectExpr("image_name", "was_live", "n_bytes")
    )


def verify_files(files: DataFrame) -> DataFrame:
    """Return each file's size, MD5 checksum and `status`: `foreign`, `empty`, `corrupt` or `ok`."""
    return files.selectExpr(
        "image_name",
        "bigint(length(content)) AS n_bytes",
        "md5(content) AS content_md5",
    ).selectExpr(
        "*",
        f"""CASE
            WHEN NOT {regex_full_match("image_name", IMAGE_NAME_PATTERN)} THEN 'foreign'
            WHEN n_bytes = 0 THEN 'empty'
            WHEN content_md5 != left(image_name, 32) THEN 'corrupt'
            ELSE 'ok' END AS status""",
    )


def find_broken_live_images(mart: DataFrame, files: DataFrame) -> DataFrame:
    """Find live images whose file is `missing` or `damaged`, as reported in the `problem` column."""
    checksum_results = files.selectExpr(
        "image_name", "md5(content) = left(image_name, 32) AS is_sound"
    )
    return (
        get_live_images(mart)
        .join(checksum_results, "image_name", "left")
        .filter("is_sound IS NOT TRUE")
        .selectExpr(
            "image_name", "IF(is_sound IS NULL, 'missing', 'damaged') AS problem"
        )
    )


def find_items_missing_images(mart: DataFrame, files: DataFrame) -> DataFrame:
    """Find items that reference a missing or empty image file."""
    non_empty_files = get_file_sizes(files).filter("n_bytes > 0")
    return (
        skew_join(
            explode_images(mart, *ITEM_KEY).distinct(),
            non_empty_files,
            ["image_name"],
            "left",
        )
        .groupBy(*ITEM_KEY)
        .agg(
            *to_columns(
                "count(*) AS n_pictures",
                "count_if(n_bytes IS NULL) AS n_missing",
                sorted_string_agg("IF(n_bytes IS NULL, image_name, NULL)", "it", ",")
                + " AS missing_names",
            )
        )
        .filter("n_missing > 0")
    )


def find_redundant_files(files: DataFrame) -> DataFrame:
    """Map each non-empty duplicate file to `keep_name`, the copy whose name sorts first.

    Files are compared by size and SHA-256 to avoid shuffling image content. MD5 is unsuitable
    because collisions are easy to construct.
    """
    digests = files.filter("length(content) > 0").selectExpr(
        "image_name",
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS digest",
    )
    canonical_files = (
        digests.groupBy("digest", "n_bytes")
        .agg(*to_columns("min(image_name) AS keep_name", "count(*) AS n_files"))
        .filter("n_files > 1")
    )
    return (
        skew_join(digests, canonical_files, ["digest", "n_bytes"])
        .filter("image_name != keep_name")
        .selectExpr("image_name", "keep_name", "n_bytes")
    )


def summarise_duplicate_files(files: DataFrame) -> DataFrame:
    """Aggregate `find_redundant_files` to one row per duplicate group, with total wasted bytes."""
    return (
        find_redundant_files(files)
        .groupBy("keep_name")
        .agg(
            *to_columns(
                f"{sorted_string_agg('image_name', 'it', ',')} AS other_names",
                "count(*) + 1 AS n_files",
                "max(n_bytes) AS n_bytes",
                "sum(n_bytes) AS wasted_bytes",
            )
        )
    )


def compute_supplier_storage(mart: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each supplier's referenced, deduplicated and exclusively used image bytes."""
    # explode_outer emits a null name, which keeps suppliers without images in the result.
    reference_counts = (
        mart.selectExpr("supplier_id", "explode_outer(image_paths) AS image_name")
        .groupBy("supplier_id", "image_name")
        .agg(expr("count(image_name) AS n_references"))
    )
    image_stats = (
        reference_counts.groupBy("image_name")
        .agg(expr("sum(n_references) AS n_all_references"))
        .join(get_file_sizes(files), "image_name")
    )
    return (
        skew_join(reference_counts, image_stats, ["image_name"], "left")
        .groupBy("supplier_id")
        .agg(
            *to_columns(
                "sum(n_references) AS n_references",
                "sum(n_references * coalesce(n_bytes, 0)) AS referenced_bytes",
                "count(image_name) AS n_pictures",
                "sum(coalesce(n_bytes, 0)) AS stored_bytes",
                "sum(IF(n_references = n_all_references, n_bytes, 0)) AS exclusive_bytes",
            )
        )
    )
