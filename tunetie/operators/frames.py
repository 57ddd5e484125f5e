"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a backtick-quoted, comma-separated list for a SQL expression."""
    return ", ".join(f"`{name}`" for name in names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union `dfs`, prepending a `label_column` that holds the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, evaluating each expression only once per row.

    When pushing a filter below a projection, Catalyst inlines the projected expression at every
    reference in the filter. It cannot push a filter through a generator, so a single-row generator
    serves as a barrier to predicate pushdown.
    """
    df = df.withColumns(dict(columns))
    column_list = format_column_list(columns)
    barrier_df = df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
    return barrier_df.selectExpr(*(f"`{name}`" for name in df.columns))
