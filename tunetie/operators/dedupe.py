"""Deduplication and top-N selection per key.

Every function reduces each partition before the shuffle, so a hot key costs no more than any
other. Null keys are treated as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the row with the smallest `order_by` values per key. Nulls sort lowest."""
    return _deduplicate_by_order(df, keys, order_by, F.min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the row with the largest `order_by` values per key. Nulls sort lowest."""
    return _deduplicate_by_order(df, keys, order_by, F.max_by)


def keep_smallest_id(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return each key with its minimum id, which is null only if all of its ids are null."""
    return (
        df.groupBy(*keys)
        .agg(F.min(id_column).alias(id_column))
        .select(id_column, *keys)
    )


def keep_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Keep the first `n` rows per key, with a 1-based row number in `rank_column`."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= n
    )


def _deduplicate_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_kept")
    )
    return deduplicated.select(
        *(name if name in keys else f"_kept.`{name}`" for name in df.columns)
    )
