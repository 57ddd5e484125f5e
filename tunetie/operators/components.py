"""Connected components by repeated graph contraction.

Each task finds the local components of one bounded partition of the edges. Every node is then
labelled with the lowest-ranked node it reaches in any partition, and the edges between labels form
a smaller graph that is solved recursively. Ranks are random, so even a chain shrinks by a constant
factor at every level (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.operators.joins import skew_join
from tunetie.sources.stages import short_lived_stages, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 250_000

_EDGE_COLUMNS = ("source", "target")


def with_components(
    df: DataFrame,
    node_column: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add the `component` of each row's `node_column`. An isolated node is its own component."""
    components = connected_components(edges, edges_per_task).withColumnRenamed(
        "node", node_column
    )
    labelled = skew_join(df, components, [node_column], "left")
    return labelled.withColumn("component", F.coalesce("component", node_column))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, identified by a member node."""
    return _compute_components(
        edges.toDF(*_EDGE_COLUMNS).dropna().distinct(), edges_per_task, level=0
    )


def _compute_components(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    with short_lived_stages(edges.sparkSession) as scope:
        edges = stage(edges)
        num_tasks = ceil(edges.count() / edges_per_task)
        if num_tasks <= 1:
            return scope.keep(
                _find_components_per_partition(edges.repartition(1), level)
            )

        local_components = _find_components_per_partition(
            edges.repartition(num_tasks, *_EDGE_COLUMNS), level
        )
        rank = F.xxhash64("component", F.lit(level))
        labels = stage(
            local_components.groupBy("node").agg(
                F.min_by("component", rank).alias("name")
            )
        )
        contracted = stage(_contract_edges(edges, labels))
        scope.release(edges)
        merged = _compute_components(
            contracted, edges_per_task, level + 1
        ).withColumnRenamed("node", "name")
        labelled = skew_join(labels, merged, ["name"], "left")
        return scope.keep(
            labelled.selectExpr("node", "nvl(component, name) AS component")
        )


def _find_components_per_partition(edges: DataFrame, level: int) -> DataFrame:
    node_type = edges.schema["source"].dataType.simpleString()
    ranked = edges.selectExpr(
        "*",
        *(f"xxhash64({column}, {level}) AS {column}_rank" for column in _EDGE_COLUMNS),
    )
    return ranked.mapInArrow(
        _find_local_components, f"node {node_type}, component {node_type}"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for column in _EDGE_COLUMNS:
        labelled = skew_join(
            edges, labels.withColumnRenamed("node", column), [column], "left"
        )
        edges = labelled.drop(column).withColumnRenamed("name", column)
    return (
        edges.filter("source <> target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node reachable within this partition's edges."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in _EDGE_COLUMNS for batch in batches]
    ).dictionary_encode()
    endpoint_ranks = np.concatenate(
        [batch[f"{column}_rank"] for column in _EDGE_COLUMNS for batch in batches]
    )
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = endpoint_ranks

    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    node_indices = np.argsort(rank_order)
    roots = _find_roots(node_indices[endpoints.indices].reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def _find_roots(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    parents = np.arange(node_count)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents
