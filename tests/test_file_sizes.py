"""Test that delimited output of any size is split into files small enough for one task to read."""

from __future__ import annotations

from tunetie.sources.delimited import read_csv, write_csv


def test_large_partition_is_written_as_multiple_files(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1).selectExpr("id", r"'two\nlines' AS text")
    write_csv(df, path := str(tmp_path / "pairs"), header=False)
    reloaded = read_csv(spark, path, df.schema, header=False).filter(
        r"text = 'two\nlines'"
    )
    records_per_file = [
        count for _, count in reloaded.groupBy("_metadata.file_name").count().collect()
    ]
    assert sorted(records_per_file) == [100_000, 250_000, 250_000]
