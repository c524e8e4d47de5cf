"""Writers: a repeated write leaves one copy; a partitioned rewrite replaces only its partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitboss.sinks import materialize, merge_rows, write_lines, write_table


def test_repeated_writes_leave_one_copy(spark, tmp_path):
    df = spark.createDataFrame([(1, "Count: 0"), (2, "Count: -1")], "seq long, line string")
    for _ in range(2):
        write_table(df, str(tmp_path / "t"))
        write_lines(df, "line", str(tmp_path / "lines"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "lines")).collect()) == ["Count: -1", "Count: 0"]
    assert materialize(df, str(tmp_path / "m")).count() == 2


def test_partitioned_rewrite_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "p")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, day string")
    write_table(first, path, ["day"])
    again = spark.createDataFrame([(3, "b")], "id long, day string")
    write_table(again, path, ["day"])
    got = sorted((r.id, r.day) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (3, "b")]


@pytest.mark.parametrize("partition", [None, "day"])
def test_an_interrupted_merge_loses_nothing_and_can_be_run_again(spark, tmp_path, partition):
    path, rows = str(tmp_path / "t"), lambda ids: spark.createDataFrame([(n, f"d{n % 3}", None) for n in ids], "id long, day string, note string")
    held = lambda: sorted(r.id for r in spark.read.parquet(path).collect())
    merge_rows(rows([1, 2, 3]), path, ["id"], partition)
    fails = rows([2, 3, 4, 5]).withColumn("note", F.when(F.col("id") == 5, F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        merge_rows(fails, path, ["id"], partition)
    assert held()[:3] == [1, 2, 3]
    # Of a merge that stopped while its files were moved into place, some rows are there.
    merge_rows(rows([4]), path, ["id"], partition)
    for _ in range(2):
        merged = merge_rows(rows([2, 3, 4, 5]), path, ["id", "note"], partition)
    assert held() == [1, 2, 3, 4, 5] and merged.columns == ["id", "day", "note"]
