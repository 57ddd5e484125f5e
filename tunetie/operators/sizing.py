"""Size estimates for choosing between execution plans for small and large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.sources.stages import stage

_BYTES_PER_BUSY_CORE = 1 << 20


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` in bytes, derived from its input file sizes.

    The estimate is far too high after a join and too low after an explode; stage the DataFrame
    first to get its actual size.
    """
    return int(df._jdf.queryExecution().withCachedData().stats().sizeInBytes())


def get_source_bytes(df: DataFrame) -> int | None:
    """Return the total size in bytes of the files and tables `df` reads, or None if unknown."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return None if unknown_size in sizes else sum(sizes)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    return estimate_plan_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def stage_unless_small(df: DataFrame) -> DataFrame:
    """Stage `df` to get its actual size, unless its estimate is already small enough to broadcast."""
    return df if fits_broadcast(df) else stage(df)


def spread_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before a step that multiplies its rows.

    Spark sizes tasks by input bytes, so it would otherwise run that step on a single core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_plan_bytes(df) < num_cores * _BYTES_PER_BUSY_CORE:
        return df.repartition(num_cores)
    return df
