"""Connected components and distances on edge tables with string columns `src` and `dst`.

Propagating one hop at a time would take one Spark stage per edge of a long path. Instead, each
task processes its local edges to convergence, and the shuffle between iterations merges the
results. Adaptive query execution sizes the partitions and splits the edges of high-degree nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.operators.distribution import skew_join
from offermill.session import register_pickle_by_value
from offermill.workspace import checkpointed

register_pickle_by_value(__name__)

# Maximum number of edges a task processes in memory at a time.
EDGES_PER_CHUNK = 1_000_000
_UNREACHED = 1 << 62


def connected_components(
    edges: DataFrame, edges_per_share: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each non-isolated `node` and its `component`, identified by one of its members.

    Each iteration contracts the graph. Nodes get a random rank, edges are partitioned by their
    higher-ranked endpoint, and each local component contracts to its lowest-ranked node. A node
    with multiple roots connects them in the next, smaller graph. The number of iterations is
    logarithmic in the node count, regardless of path length. The final iteration runs once the
    remaining edges fit in a single chunk of `edges_per_share`.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_local_components, _iter_chunks(batches, edges_per_share))

    parents = []
    edges = edges.filter("src != dst")
    while True:
        ranked = edges.selectExpr(
            "src",
            "dst",
            f"xxhash64({len(parents)}, src) AS src_rank",
            f"xxhash64({len(parents)}, dst) AS dst_rank",
        ).selectExpr("*", "greatest(src_rank, dst_rank) AS owner")
        if edges.count() <= edges_per_share:
            final_roots = ranked.repartition(1).mapInArrow(
                contract_partition, "node STRING, root STRING"
            )
            parents.append(checkpointed(final_roots))
            break
        roots = checkpointed(
            ranked.hint("rebalance", "owner")
            .mapInArrow(contract_partition, "node STRING, root STRING")
            .groupBy("node")
            # Each chunk contributes at most one root per node.
            .agg(expr("collect_set(root) AS roots"))
        )
        parents.append(roots.selectExpr("node", "array_min(roots) AS parent"))
        edges = (
            roots.selectExpr("array_min(roots) AS src", "explode(roots) AS dst")
            .filter("src != dst")
            .distinct()
        )

    components = parents.pop().toDF("node", "component")
    for level in reversed(parents):
        joined = skew_join(
            level, components.toDF("parent", "component"), ["parent"], "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return components


def shortest_distances(
    edges: DataFrame, sources: DataFrame, edges_per_share: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each reachable `node` and its `distance` in edges from the nearest node in `sources`.

    `edges` must also have a `component` column. Partitioning on it colocates a component's edges
    when they fit in one task, so most components converge in the first iteration.
    """

    def relax_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_relax_edges, _iter_chunks(batches, edges_per_share))

    distances = checkpointed(sources.selectExpr("node", "0L AS distance"))
    while True:
        triplets = edges
        for endpoint in ("src", "dst"):
            triplets = skew_join(
                triplets,
                distances.toDF(endpoint, f"{endpoint}_distance"),
                [endpoint],
                "left",
            )
        updates = triplets.hint("rebalance", "component").mapInArrow(
            relax_partition, distances.schema
        )
        merged = checkpointed(
            distances.selectExpr("*", "false AS is_new")
            .union(updates.selectExpr("*", "true"))
            .groupBy("node")
            .agg(expr("min(distance) AS distance"), expr("bool_or(is_new) AS is_new"))
        )
        distances = merged.drop("is_new")
        if merged.filter("is_new").isEmpty():
            return distances


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _index_nodes(share: pa.Table, attribute: str, fill_value: int = 0):
    """Dictionary-encode a chunk into node names, `src` and `dst` indices, and per-node values."""
    endpoints = pa.concat_arrays(
        [*share["src"].chunks, *share["dst"].chunks]
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    values = np.empty(len(endpoints.dictionary), np.int64)
    values[src] = share[f"src_{attribute}"].fill_null(fill_value).to_numpy()
    values[dst] = share[f"dst_{attribute}"].fill_null(fill_value).to_numpy()
    return endpoints.dictionary, src, dst, values


def _find_local_components(share: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-ranked node of its local component."""
    names, src, dst, ranks = _index_nodes(share, "rank")
    rank_order = np.argsort(ranks)
    positions = np.argsort(rank_order)
    names = names.take(rank_order)
    src = positions[src]
    dst = positions[dst]
    root = np.arange(len(names))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return pa.record_batch({"node": names, "root": names.take(root)})


def _relax_edges(share: pa.Table) -> pa.RecordBatch:
    """Relax a chunk's edges and return the improved nodes with their new distances."""
    names, src, dst, initial_distance = _index_nodes(share, "distance", _UNREACHED)
    tails = np.concatenate([src, dst])
    heads = np.concatenate([dst, src])
    neighbours = heads[np.argsort(tails)]
    degrees = np.bincount(tails, minlength=len(names))
    adjacency_ends = np.cumsum(degrees)
    distance = initial_distance.copy()
    frontier = np.flatnonzero(distance < _UNREACHED)
    while len(frontier):
        fan_out = degrees[frontier]
        offsets = np.repeat(adjacency_ends[frontier] - np.cumsum(fan_out), fan_out)
        targets = neighbours[offsets + np.arange(len(offsets))]
        candidate_distance = np.repeat(distance[frontier] + 1, fan_out)
        frontier = np.unique(targets[candidate_distance < distance[targets]])
        np.minimum.at(distance, targets, candidate_distance)
    improved = distance < initial_distance
    return pa.record_batch(
        {"node": names.filter(improved), "distance": distance[improved]}
    )
