"""Exact and near-duplicate document clustering.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold,
and each connected component is a cluster (a "class" in column names). LSH banding of BagMinHash
signatures buckets the candidates, and every edge is verified on the full multisets. Buckets are
never capped or expanded into all pairs:

1. Identical texts are deduplicated into one node before bucketing.
2. Each bucket member is compared with one pivot. This resolves most buckets, regardless of size.
3. Members of buckets that still span several clusters go through an exact prefix filter (Xiao et
   al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). It prunes texts that only
   share boilerplate and generates only cross-cluster candidate pairs, again starting with pivots.
"""

from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
)

from offermill.functions.sql import to_columns
from offermill.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from offermill.llm.frames import (
    make_chunked_udf,
    digest,
    unique_column_name,
    text_or_empty,
)
from offermill.llm.id_ranges import doc_id_nulls_last
from offermill.operators.distribution import AdaptiveLookup, skew_join
from offermill.operators.graph import connected_components
from offermill.workspace import scratch_table, stored

THRESHOLD = 0.8
SHINGLE_WORDS = 5
N_BANDS = 32
# Use the longest bands that keep the miss rate for a pair at the threshold within this limit.
_FALSE_NEGATIVE_RATE = 1e-4
_MAX_ROWS_PER_BAND = 8
_EPSILON = 1e-9
_CHUNK_BYTES = 512 << 10

PersistFn = Callable[[DataFrame], DataFrame]


def classify_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` in the row's cluster, and `class_size`, its row count.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle, so all null and blank texts form one cluster. Rows
    are keyed by text, so rows with the same id can be in different clusters. A null id is treated
    as the largest possible id.
    """
    temp_cols = key, class_id, _, class_size = _temp_column_names(docs)
    clusters = _cluster_texts(docs, threshold, shingle_words, temp_cols)
    joined = clusters.join_to(
        docs.withColumn(key, digest(text_or_empty())), [key], "left"
    )
    output_cols = {
        "class_id": coalesce(class_id, doc_id_nulls_last()),
        "class_size": coalesce(class_size, lit(1)),
    }
    return joined.withColumns(output_cols).drop(*temp_cols)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per `classify_near_duplicates` cluster, choosing the smallest id."""
    temp_cols = key, class_id, is_first, class_size = _temp_column_names(docs)
    clusters = _cluster_texts(docs, threshold, shingle_words, temp_cols)
    joined = clusters.join_to(
        docs.withColumn(key, digest(text_or_empty())), [key], "left"
    )
    representatives = joined.filter(
        col(is_first) & (col(class_id) == doc_id_nulls_last())
    ).dropDuplicates([key])
    return (
        joined.filter(col(class_size).isNull()).union(representatives).drop(*temp_cols)
    )


def _temp_column_names(docs: DataFrame) -> list[str]:
    return [
        unique_column_name(docs, name)
        for name in ("_key", "_class_id", "_is_first", "_class_size")
    ]


def _cluster_texts(
    docs: DataFrame, threshold: float, shingle_words: int, column_names: list[str]
) -> AdaptiveLookup:
    """Build a lookup of the texts in multi-row clusters. Its columns, named by `column_names`, are
    the text key, the cluster id, whether the representative row has this text, and the cluster size.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    keyed_docs = docs.select(
        digest(text_or_empty()).alias("key"),
        doc_id_nulls_last().alias("doc_id"),
        "text",
    )
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(df))

        texts = persist(_compute_lsh_buckets(keyed_docs, threshold, shingle_words))
        members = persist(_find_shared_buckets(texts, persist))
        shingle_sets = persist(
            _build_shingle_sets(keyed_docs, texts, members, shingle_words, persist)
        )
        components = _VerifiedComponents(shingle_sets, threshold, persist)
        components.verify(members.select("node", col("pivot").alias("other")))
        prefix_index = persist(
            _with_pivot(
                _build_prefix_index(components.unsettled_sets(members), threshold)
            )
        )
        if not prefix_index.isEmpty():
            components.verify(_pivot_pairs(components.with_sides(prefix_index)))
            components.verify(_remaining_pairs(components.with_sides(prefix_index)))
        return AdaptiveLookup(
            _classes(components.with_component(texts)).toDF(*column_names), stored
        )


def _compute_lsh_buckets(
    keyed_docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return one `node` per distinct text, with its smallest `doc_id`, `n_rows` and `buckets`."""
    band_sizes = np.arange(1, _MAX_ROWS_PER_BAND + 1)
    rows_per_band = int(
        band_sizes[
            (1 - threshold**band_sizes) ** N_BANDS <= _FALSE_NEGATIVE_RATE
        ].max(initial=1)
    )

    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, shingle_words)
        return compute_band_keys(
            compute_signatures(bags, N_BANDS * rows_per_band), N_BANDS
        )

    bucketed = keyed_docs.withColumn(
        "buckets",
        make_chunked_udf(compute_buckets, "array<bigint>", _CHUNK_BYTES)("text"),
    )
    return (
        bucketed.groupBy("key")
        .agg(
            *to_columns(
                "min(doc_id) AS doc_id",
                "count(*) AS n_rows",
                "first(buckets) AS buckets",
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_shared_buckets(texts: DataFrame, keep: PersistFn) -> DataFrame:
    """Return each `node` of each multi-node `bucket`, with the bucket's size `n` and `pivot`."""
    members = texts.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        *to_columns("min(node) AS pivot", "count(*) AS n")
    )
    return AdaptiveLookup(buckets.filter("n > 1"), keep).join_to(members, ["bucket"])


def _build_shingle_sets(
    keyed_docs: DataFrame,
    texts: DataFrame,
    members: DataFrame,
    shingle_words: int,
    keep: PersistFn,
) -> DataFrame:
    """Compute `shingles` for each `node` in a shared bucket, skipping all other texts."""
    candidate_nodes = texts.join(members, "node", "left_semi").select(
        "key", "doc_id", "node"
    )
    candidate_docs = AdaptiveLookup(candidate_nodes, keep).join_to(
        keyed_docs, ["key", "doc_id"]
    )
    shingles_udf = make_chunked_udf(
        lambda batch: build_shingle_bags(batch, shingle_words).as_sets(),
        "array<bigint>",
        _CHUNK_BYTES,
    )
    return candidate_docs.select(
        "node", shingles_udf("text").alias("shingles")
    ).dropDuplicates(["node"])


def _classes(texts: DataFrame) -> DataFrame:
    clusters = texts.groupBy("component").agg(
        *to_columns("min(struct(doc_id, key)) AS first", "sum(n_rows) AS class_size")
    )
    return skew_join(
        texts, clusters.filter("class_size > 1"), ["component"]
    ).selectExpr("key", "first.doc_id", "first.key = key", "class_size")


class _VerifiedComponents:
    """Connected components of the edges verified so far."""

    def __init__(self, shingle_sets: DataFrame, threshold: float, keep: PersistFn):
        self._sets = shingle_sets
        self._threshold = threshold
        self._keep = keep
        self._components: AdaptiveLookup | None = None

    def with_component(self, df: DataFrame) -> DataFrame:
        """Add the `component` of each `node`."""
        if self._components is None:
            return df.withColumn("component", col("node"))
        joined = self._components.join_to(df, ["node"], "left")
        return joined.withColumn("component", coalesce("component", "node"))

    def with_sides(self, entries: DataFrame) -> DataFrame:
        """Add each entry's `component` and `is_inside`, true if its pivot is in that component."""
        pivots = self.with_component(
            entries.selectExpr("struct(*) AS entry", "pivot.node")
        )
        labeled = self.with_component(
            pivots.selectExpr("entry.*", "component AS pivots")
        )
        return labeled.withColumn("is_inside", expr("component = pivots"))

    def verify(self, pairs: DataFrame) -> None:
        """Merge the components of (`node`, `other`) pairs that meet the similarity threshold."""
        pairs = pairs.selectExpr(
            "least(node, other) AS src", "greatest(node, other) AS dst"
        )
        pairs = pairs.filter("src != dst").distinct()
        for endpoint in ("src", "dst"):
            pairs = skew_join(
                pairs, self._sets.toDF(endpoint, f"{endpoint}_set"), [endpoint]
            )
        overlap = size(array_intersect("src_set", "dst_set"))
        min_overlap = (
            self._threshold
            / (1 + self._threshold)
            * (size("src_set") + size("dst_set"))
        )
        edges = self._keep(
            pairs.filter(overlap >= min_overlap - _EPSILON).select("src", "dst")
        )
        if edges.isEmpty():
            return
        if self._components is not None:
            edges = edges.union(self._components.table)
        components = connected_components(
            edges.selectExpr("string(src)", "string(dst)")
        )
        numeric_components = components.selectExpr("bigint(node)", "bigint(component)")
        self._components = AdaptiveLookup(numeric_components, self._keep)

    def unsettled_sets(self, members: DataFrame) -> DataFrame:
        """Return shingle sets for nodes in buckets where pivot comparison may have missed edges."""
        members = members.filter("n > 2")
        by_bucket = self.with_component(members).groupBy("bucket")
        split_buckets = by_bucket.agg(
            expr("min(component) < max(component) AS is_split")
        ).filter("is_split")
        return self._sets.join(
            skew_join(members, split_buckets, ["bucket"]), "node", "left_semi"
        )


def _build_prefix_index(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each node by the shingles that could be the rarest one it shares with a match.

    With shingles in ascending frequency order, the overlap is bounded by the length of the suffix
    starting at the rarest shared one. `room` is the largest candidate `size` for which that bound
    meets the threshold.
    """
    postings = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    max_overlap = row_number().over(frequency_window)
    max_match_size = floor(
        (max_overlap + _EPSILON) * (1 + threshold) / threshold
    ) - col("size")
    entries = (
        skew_join(postings, shared_shingles, ["shingle"])
        .withColumn("room", max_match_size)
        .drop("count")
    )
    return entries.filter(col("room") + _EPSILON >= threshold * col("size"))


def _with_pivot(entries: DataFrame) -> DataFrame:
    """Add each shingle's `pivot`, the entry maximizing `room - size`; drop unmatchable entries."""
    shingle_stats = entries.groupBy("shingle").agg(
        expr("max(struct(room - size, node, size, room)) AS pivot"),
        expr("min(size) AS min_size"),
        expr("max(room) AS max_room"),
    )
    # The smaller node of any match has room >= size. If the pivot fails this, every entry does.
    candidates = skew_join(
        entries, shingle_stats.filter("pivot.room >= pivot.size"), ["shingle"]
    )
    return candidates.filter("room >= min_size AND size <= max_room").drop(
        "min_size", "max_room"
    )


def _pivot_pairs(entries: DataFrame) -> DataFrame:
    candidate_filter = "NOT is_inside AND size <= pivot.room AND pivot.size <= room"
    return entries.filter(candidate_filter).selectExpr("node", "pivot.node AS other")


def _remaining_pairs(entries: DataFrame) -> DataFrame:
    """Return size-compatible cross-component pairs, never joining within the pivot's component."""
    entries = entries.filter("node != pivot.node")
    smaller_entries = entries.filter("room >= size").selectExpr(
        "shingle",
        "explode(if(is_inside, array(false), array(false, true))) AS is_inside",
        "struct(node, size, room, component) AS small",
    )
    candidate_filter = (
        "component != small.component AND size BETWEEN small.size AND small.room"
    )
    pairs = skew_join(entries, smaller_entries, ["shingle", "is_inside"])
    pairs = pairs.filter(f"{candidate_filter} AND small.size <= room")
    return pairs.selectExpr("node", "small.node AS other")
