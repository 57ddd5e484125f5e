"""Greedy one-to-one assignment: accept links in rank order if both endpoints are still unmatched.

The algorithm is sequential by definition, but most of it can be parallelized. A link that ranks
first for both of its endpoints is always accepted. Two aggregations find these mutual best links,
and that step repeats while it makes enough progress. The remaining links form independent connected
components, which are processed in parallel. Components too large for one task are range-partitioned
by rank and processed one range at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.operators.components import with_components
from tunetie.operators.dedupe import keep_first
from tunetie.operators.frames import union_all
from tunetie.operators.joins import skew_join
from tunetie.sources.stages import StageScope, short_lived_stages, stage

LINKS_PER_TASK = 250_000
# Repeat the parallel step as long as at most this fraction of the links remains after it.
_GOOD_PROGRESS = 0.8


def assign_one_to_one(
    links: DataFrame,
    id_columns: tuple[str, str],
    order_by: Sequence[str | Column],
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return the links chosen by greedy matching in ascending `order_by`, then `id_columns`, order.

    The two id columns must be non-null, and each pair of ids must be unique.
    """
    with short_lived_stages(links.sparkSession) as scope:
        links = stage(links.withColumn("_rank", F.struct(*order_by, *id_columns)))
        accepted, previous_count = [], inf
        while (
            links_per_task < (count := links.count()) <= _GOOD_PROGRESS * previous_count
        ):
            accepted.append(stage(_get_mutual_best_links(links, id_columns)))
            remaining = _drop_conflicting_links(links, accepted[-1], id_columns)
            scope.release(links)
            links, previous_count = remaining, count

        num_tasks = ceil(count / links_per_task)
        if num_tasks <= 1:
            accepted.append(_assign_greedily(links.repartition(1), id_columns))
        else:
            small, large = _split_by_component_size(links, id_columns, links_per_task)
            accepted.append(
                _assign_greedily(
                    small.repartition(num_tasks, "component").drop("component"),
                    id_columns,
                )
            )
            partitioned = large.repartitionByRange(num_tasks, "_rank")
            partitioned = stage(
                partitioned.withColumn("_range", F.spark_partition_id())
            )
            accepted += _assign_ranges(partitioned, id_columns, scope)
        return scope.keep(union_all(accepted).drop("_rank"))


def _assign_ranges(
    links: DataFrame, id_columns: tuple[str, str], scope: StageScope
) -> list[DataFrame]:
    """Recursively assign the first half of the rank ranges, then the non-conflicting remainder.

    Bisecting checks each link against earlier matches only a logarithmic number of times.
    """
    min_range, max_range = links.agg(F.min("_range"), F.max("_range")).first()
    if min_range == max_range:
        return [
            stage(_assign_greedily(links.drop("_range").repartition(1), id_columns))
        ]
    in_first_half = F.col("_range") <= (min_range + max_range) // 2
    accepted = _assign_ranges(links.filter(in_first_half), id_columns, scope)
    remaining = _drop_conflicting_links(
        links.filter(~in_first_half), union_all(accepted), id_columns
    )
    accepted += _assign_ranges(remaining, id_columns, scope)
    scope.release(remaining)
    return accepted


def _get_mutual_best_links(links: DataFrame, id_columns: tuple[str, str]) -> DataFrame:
    left_best, right_best = (
        keep_first(links, [column], ["_rank"]) for column in id_columns
    )
    return left_best.join(right_best, list(id_columns), "semi").select(*links.columns)


def _drop_conflicting_links(
    links: DataFrame, kept: DataFrame, id_columns: tuple[str, str]
) -> DataFrame:
    for column in id_columns:
        links = skew_join(links, kept.select(column), [column], "anti")
    return stage(links)


def _split_by_component_size(
    links: DataFrame, id_columns: tuple[str, str], max_links: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links of components within `max_links`, with their `component`, and the rest."""
    # A hash collision would only merge two components, which does not change the result.
    left_node, right_node = (F.xxhash64(F.lit(column), column) for column in id_columns)
    edges = links.select(left_node, right_node)
    labelled = stage(
        with_components(links.withColumn("_node", left_node), "_node", edges)
    )
    labelled = labelled.drop("_node")
    component_sizes = labelled.groupBy("component").count()
    large_components = stage(
        component_sizes.filter(F.col("count") > max_links).select("component")
    )
    return (
        skew_join(labelled, large_components, ["component"], "anti"),
        skew_join(labelled, large_components, ["component"], "semi").drop("component"),
    )


def _assign_greedily(links: DataFrame, id_columns: tuple[str, str]) -> DataFrame:
    """Run greedy matching within each partition, in rank order."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched_left, matched_right = set(), set()
        for batch in batches:
            is_accepted = []
            for left_id, right_id in zip(
                *(batch[column].to_pylist() for column in id_columns)
            ):
                is_accepted.append(
                    left_id not in matched_left and right_id not in matched_right
                )
                if is_accepted[-1]:
                    matched_left.add(left_id)
                    matched_right.add(right_id)
            yield batch.filter(pa.array(is_accepted, pa.bool_()))

    return links.sortWithinPartitions("_rank").mapInArrow(match_partition, links.schema)
