"""DuckDB reference queries for `plans.offsets`."""

from offermill.plans.common_sql import COMMITTED_POSITIONS

COMMIT_FEED_OFFSETS = """
SELECT batch_id, topic, partition_no, max(offset_no) + 1 AS next_offset, count(*) AS n_messages,
    rank() OVER (PARTITION BY topic, partition_no ORDER BY batch_id DESC) = 1 AS is_final
FROM offer_feed GROUP BY batch_id, topic, partition_no"""

CONSUMER_LAG = f"""
WITH {COMMITTED_POSITIONS},
    messages AS (
        SELECT *, (offset_no < committed_offset) IS NOT TRUE AS is_pending
        FROM offer_feed FULL JOIN positions USING (topic, partition_no))
SELECT topic, partition_no, committed_offset, max(offset_no) + 1 AS end_offset,
    count(DISTINCT offset_no) FILTER (is_pending) AS n_pending,
    min(sent_at) FILTER (is_pending) AS oldest_pending_at
FROM messages GROUP BY ALL"""

OFFSET_GAPS = """
SELECT topic, partition_no,
    lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) + 1 AS gap_start,
    offset_no - 1 AS gap_end, gap_end - gap_start + 1 AS n_missing
FROM offer_feed QUALIFY n_missing > 0"""

SPLIT_BACKLOG_INTO_POLLS = """
SELECT *, (row_number() OVER (ORDER BY offset_no, topic, partition_no) + 3999) // 4000 AS poll_no
FROM (SELECT DISTINCT topic, partition_no, offset_no FROM offer_feed)"""

MERGE_RUN_METADATA = """
WITH runs AS (
        SELECT run_id, count(*) AS n_chunks,
            coalesce(sum(items_count), 0)::BIGINT AS items_count,
            coalesce(sum(new_images_count), 0)::BIGINT AS new_images_count,
            list_sort(list_distinct(flatten(list(coalesce(batch_suppliers, []))))) AS sending,
            list_sort(list_distinct(flatten(list(coalesce(new_suppliers, []))))) AS joining
        FROM (SELECT DISTINCT * FROM run_chunks) GROUP BY run_id),
    positions AS (
        SELECT run_id, topic, partition_no, max(next_offset) AS next_offset
        FROM (SELECT run_id, unnest(next_offsets, recursive := true) FROM run_chunks) GROUP BY ALL)
SELECT run_id, n_chunks, items_count, new_images_count,
    coalesce(array_to_string(sending, ','), '') AS batch_suppliers,
    coalesce(array_to_string(joining, ','), '') AS new_suppliers,
    len(joining) AS new_suppliers_count,
    (SELECT coalesce(string_agg(topic || ':' || partition_no || '=' || next_offset, ','
                                ORDER BY topic, partition_no), '')
     FROM positions WHERE run_id = runs.run_id) AS next_offsets
FROM runs"""
