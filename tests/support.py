"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunetie.functions.text import Rule
from tunetie.operators import joins
from tunetie.sources.tables import SCHEMAS


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with size statistics for the optimiser, padding short rows with nulls."""
    return spark.createDataFrame(arrow_table(rows, SCHEMAS.get(schema, schema)))


def create_text_df(
    spark: SparkSession, values: Iterable[str | None], column_name: str = "text"
) -> DataFrame:
    return create_df(spark, [(value,) for value in values], f"{column_name} string")


def evaluate_rule(
    spark: SparkSession, rule: Rule, values: Iterable[str | None]
) -> dict:
    """Apply `rule` to each value and return a mapping from input to output."""
    return dict(
        create_text_df(spark, values).select("text", rule(F.col("text"))).collect()
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a multiset of rows for order-insensitive comparison, rounding floats to 9 decimals."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def add_rows(folder: Path, table: str, rows: pa.Table | Iterable[Sequence]) -> str:
    """Append `rows` as one Parquet file to a table under `folder` and return the table's path."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    data = rows if isinstance(rows, pa.Table) else arrow_table(rows, SCHEMAS[table])
    pq.write_table(data, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(path)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str | Path, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def assert_equals_sql(result: DataFrame, data_dir: str | Path, statement: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(data_dir, statement)
    assert result.columns == expected.column_names
    assert to_arrow_schema(result.schema).types == expected.schema.types
    assert to_multiset(result) == to_multiset(
        row.values() for row in expected.to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_optimized_plan(df: DataFrame) -> str:
    """Return the optimised logical plan, which also shows expressions merged into aggregations."""
    return df._jdf.queryExecution().optimizedPlan().toString()


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int
    most_rows_of_a_stage: int


def shuffled(spark: SparkSession, action: Callable[[], object]) -> ShuffleMetrics:
    """Run `action` and return the shuffle write metrics of the jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    row_counts = [stage.shuffleWriteRecords() for stage in stages]
    return ShuffleMetrics(
        sum(row_counts),
        sum(stage.shuffleWriteBytes() for stage in stages),
        max(row_counts),
    )


def generate_songs_and_assets(
    spark: SparkSession, num_songs: int, num_assets: int
) -> tuple[DataFrame, DataFrame]:
    """Generate cleaned songs and assets with MD5 digests as text. Only rows with equal IDs match."""
    title_expr = "upper(left(md5(string(id)), 24)) AS title"
    writers_expr = "upper(md5(string(-1 - id)))"
    return (
        spark.range(num_songs).selectExpr(
            "id AS song_id", title_expr, f"{writers_expr} AS composer"
        ),
        spark.range(num_assets).selectExpr(
            "string(id) AS asset_id", title_expr, f"{writers_expr} AS writers"
        ),
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def plans_for_large_inputs(spark: SparkSession) -> Iterator[None]:
    """Force large-input plans by disabling auto-broadcast and lowering the hot-key threshold."""
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, patch.object(joins, "HOT_ROWS", 20):
        yield
