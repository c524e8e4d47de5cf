"""Only keys with very many rows are cut into ranges; results equal the plain window."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitboss.operators.ordered import RANGE_COL, attach_per_key, plan_splits, running_sums, with_range


@pytest.fixture(scope="module")
def bets(spark):
    """Key 0 with 2,000 rows beside 300 keys of 5 rows each, spread over the whole order column."""
    hot = spark.range(2000).select(F.lit(0).cast("long").alias("key"), F.col("id").alias("seq"))
    small = spark.range(1500).select((F.col("id") % 300 + 1).alias("key"), (F.col("id") * 7 % 2000).alias("seq"))
    return hot.unionByName(small).withColumn("amount", F.col("seq") % 11)


@pytest.fixture(scope="module")
def split(bets):
    return plan_splits({"key": (bets, ["key"], "seq")}, 200)["key"]


def test_small_keys_stay_in_one_range(bets, split):
    ranges = with_range(bets, split).groupBy("key").agg(F.countDistinct(RANGE_COL).alias("n"))
    found = {r["key"]: r["n"] for r in ranges.collect()}
    assert found.pop(0) >= 10
    assert set(found.values()) == {1} and len(found) == 300


def test_no_key_is_cut_when_all_fit(bets):
    assert plan_splits({"key": (bets, ["key"], "seq")}, 2000) == {"key": None}


def test_running_sums_equal_the_plain_window(bets, split):
    def sums(cut):
        found = running_sums(with_range(bets, cut), ["key"], ["seq"], {"total": F.col("amount")}, cut)
        return sorted(map(tuple, found.select("key", "seq", "total").collect()))

    assert sums(split) == sums(None)


def test_saved_state_leaves_a_hot_key_on_several_tasks(spark, bets, split):
    saved = spark.range(0, 301, 2).select(F.col("id").alias("key"), (F.col("id") + 5).alias("start"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        rows = attach_per_key(with_range(bets, split), saved, ["key"], split)
        summed = running_sums(rows, ["key"], ["seq"], {"total": F.col("amount")}, split)
        tasks = summed.where("key = 0").select(F.spark_partition_id()).distinct().count()
        assert tasks > 1
        starts = {(r["key"], r["start"]) for r in summed.select("key", "start").distinct().collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert starts == {(k, None if k % 2 else k + 5) for k in range(301)}
