"""Global ranks and running totals over range partitions equal plain window results."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kirana.operators import assign_batches, collect_ordered, global_rank, keep_first, keep_last, running_totals


def _data(spark, n=3000, groups=5, hot=True):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        g = "hot" if hot and i % 3 == 0 else f"g{rnd.randrange(groups)}"
        rows.append((g, f"k{rnd.randrange(10**9):09d}-{i}", rnd.randrange(-50, 50)))
    return spark.createDataFrame(rows, "g string, k string, v int")


def test_running_totals_match_window(spark):
    df = _data(spark)
    got = running_totals(df, ["g"], ["k"], {"v": "cum"}, position="pos", count="n", partitions=7)
    w = Window.partitionBy("g").orderBy("k")
    want = df.select("g", "k", F.row_number().over(w).alias("pos"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    a = sorted(tuple(r) for r in got.select("g", "k", "pos", "cum", "n").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_global_rank_and_batches(spark):
    df = _data(spark, hot=False)
    got = {r.k: r.rank for r in global_rank(df, ["k"], partitions=5).collect()}
    keys = sorted(got)
    assert [got[k] for k in keys] == list(range(1, len(keys) + 1))
    b = assign_batches(df, ["k"], 1000).groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in b] == [1000, 1000, 1000]


def test_rank_ignores_input_partitioning(spark):
    df = _data(spark, hot=False)
    one = {r.k: r.rank for r in global_rank(df.repartition(1), ["k"]).collect()}
    many = {r.k: r.rank for r in global_rank(df.repartition(13), ["k"], partitions=3).collect()}
    assert one == many


def test_first_last_and_ordered_lists(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 2, "y"), ("b", 5, None)],
                               "k string, seq int, v string")
    assert {r.k: r.v for r in keep_last(df, ["k"], ["seq"]).collect()} == {"a": "x", "b": None}
    assert {r.k: r.v for r in keep_first(df, ["k"], ["seq"]).collect()} == {"a": "y", "b": None}
    lists = {r.k: r["values"] for r in collect_ordered(df, ["k"], "v", ["seq"]).collect()}
    assert lists == {"a": ["y", "y", "x"], "b": [None]}


def test_hot_key_lookup_spreads_the_hot_key(spark):
    """A key with a third of the rows reaches many tasks, and every row is still matched."""
    from kirana.operators import hot_keys, salted_lookup
    big = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
        .alias("key"), F.col("id").alias("row"))
    dim = spark.range(501).select(
        F.when(F.col("id") == 500, F.lit("HOT")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("key"),
        (F.col("id") * 2).alias("value"))
    assert [r.key for r in hot_keys(big, "key").collect()] == ["HOT"]
    joined = salted_lookup(big, dim, "key")
    assert joined.count() == 30000 and joined.where(F.col("value").isNull()).count() == 0
    # Look at the shuffle itself: no broadcast, no coalescing of these tiny partitions.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        tasks = (salted_lookup(big, dim, "key").withColumn("p", F.spark_partition_id())
                 .where(F.col("key") == "HOT").select("p").distinct().count())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert tasks > 1
