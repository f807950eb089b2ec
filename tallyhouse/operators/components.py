"""Connected components by iterative graph contraction."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join, mark_hot_keys
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import new_scratch_path, materialize_to_parquet


def connected_components(
    edges: DataFrame, source: str, target: str, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` linked to another, with its ``component`` (the smallest member) and ``component_size``.

    Each iteration hash-partitions the edges on both endpoints, so high-degree nodes cause no skew. Each task finds the
    components of its partition, every node is merged into its local root (leader) with the lowest priority value, and
    edges between merged nodes are dropped. Priorities are rehashed in each iteration, which shrinks even a long chain
    by a constant factor, so the number of iterations is logarithmic in the size of the graph.
    """
    node_type = edges.schema[source].dataType.simpleString()
    folder = new_scratch_path(edges.sparkSession, "components")
    remaining_edges = _normalise_edges(edges, source, target)
    leader_maps = []
    for iteration in itertools.count():
        remaining_edges = materialize_to_parquet(
            remaining_edges, f"{folder}/edges-{iteration}"
        )
        edge_count = remaining_edges.count()
        if leader_maps and not edge_count:
            break
        num_partitions = max(
            get_shuffle_partitions(edges.sparkSession),
            math.ceil(edge_count / edges_per_task),
        )
        local_roots = (
            remaining_edges.repartition(num_partitions, "a", "b")
            .withColumns(
                {
                    f"{endpoint}_priority": xxhash64(endpoint, lit(iteration))
                    for endpoint in "ab"
                }
            )
            .mapInArrow(
                _find_local_roots,
                f"node {node_type}, priority bigint, leader {node_type}",
            )
        )
        best_root = F.min(struct("priority", "leader"))["leader"]
        leaders = materialize_to_parquet(
            local_roots.groupBy("node").agg(best_root.alias("leader")),
            f"{folder}/leaders-{iteration}",
        )
        leader_maps.append(leaders)
        remaining_edges = mark_hot_keys(remaining_edges, "a", "b")
        for endpoint in "ab":
            remaining_edges = lookup_join(
                remaining_edges,
                leaders.toDF(endpoint, f"{endpoint}_leader"),
                endpoint,
                "inner",
            )
        remaining_edges = _normalise_edges(remaining_edges, "a_leader", "b_leader")

    members = leader_maps.pop()
    while leader_maps:
        resolved = lookup_join(
            mark_hot_keys(leader_maps.pop(), "leader"),
            members.toDF("leader", "last_leader"),
            "leader",
        )
        members = resolved.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
        members = materialize_to_parquet(
            members, f"{folder}/members-{len(leader_maps)}"
        )
    members = mark_hot_keys(members, "leader")
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(members, components, "leader", "inner").drop("leader")


def _normalise_edges(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return the distinct undirected edges as columns ``a`` and ``b``, excluding self-loops."""
    endpoints = least(source, target).alias("a"), greatest(source, target).alias("b")
    return edges.filter(col(source) != col(target)).select(*endpoints).distinct()


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the node with the lowest priority value in its local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in batches]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate(
        [
            batch[f"{endpoint}_priority"].to_numpy()
            for endpoint in "ab"
            for batch in batches
        ]
    )
    priority_order = np.argsort(priority)
    a, b = np.split(np.argsort(priority_order)[codes], 2)

    root = np.arange(len(priority))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]

    leader = priority_order[root]
    columns = [
        endpoints.dictionary.take(priority_order),
        pa.array(priority[leader]),
        endpoints.dictionary.take(leader),
    ]
    yield pa.record_batch(columns, names=["node", "priority", "leader"])
