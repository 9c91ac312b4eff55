"""Files, typed exports, outboxes and replication round-trip through fresh folders."""

import os

import pytest
from pyspark.sql import functions as F

from kirana.operators import apply_patch, delete_matching, upsert
from kirana.plans.exchange import delivery_stats
from kirana.schemas import  TABLES
from kirana.sources import Tables
from kirana.sources.kv import read_kv_export, write_kv_export
from kirana.sources.outbox import request_body, write_outbox
from kirana.sources.replicate import replicate_tables
from tests.compare import diff_rows


def test_equal_tables_are_compared_without_shuffling_their_rows(spark):
    from kirana.plans.exchange import compare_copy, count_differences
    table = spark.range(3_000).select((F.col("id") % 2_000).alias("n"), F.col("id").cast("string").alias("t")).union(spark.createDataFrame([(7, "7")] * 2))
    compared = compare_copy("t", table, table.repartition(3))
    assert {r.differences for r in compared.collect()} == {0}
    assert "hashpartitioning(row" not in compared._jdf.queryExecution().executedPlan().toString()
    assert count_differences(table, table.distinct()) == 2      # repeats count
    assert count_differences(table, table.withColumn("t", F.when(F.col("n") != 5, F.col("t")))) == 4


def test_kv_export_round_trip_keeps_nulls(spark, workdir, odd):
    variants = Tables(spark, odd).app_variants
    write_kv_export(variants, f"{workdir}/kv")
    back = read_kv_export(spark, f"{workdir}/kv", TABLES["app_variants"])
    assert not diff_rows([tuple(r) for r in variants.collect()], [tuple(r) for r in back.collect()])
    line = spark.read.text(f"{workdir}/kv").first()[0]
    assert '"S":' in line and "null" not in line


def test_outbox_takes_new_and_changed_bodies_once(spark, workdir):
    def send(*rows):
        write_outbox(request_body(spark.createDataFrame(rows, "sku string, v string"), ["v"]), f"{workdir}/outbox", "sku")
        return sorted((r.sku, r.body) for r in spark.read.parquet(f"{workdir}/outbox").collect())

    sent = send(("1", "a"), ("2", "b"))
    assert len(sent) == 2 and send(("1", "a"), ("2", "b")) == sent
    sent = sorted([*sent, ("2", '{"v":"new"}'), ("3", '{"v":"c"}')])
    assert send(("1", "a"), ("2", "new"), ("3", "c")) == sent
    sent = sorted([*sent, ("2", '{"v":"b"}')])
    assert send(("2", "b"), ("3", "c")) == sent == send(("2", "b"), ("3", "c"))       # changed back


def test_replicate_twice_same_counts(spark, workdir, sf001):
    t = Tables(spark, sf001)
    src = {"bins": t.bins, "stock_warehouse": t.stock_warehouse, "picks": t.picks}
    keys = {"bins": ["name"]}
    a = {r.table: r.rows_written for r in replicate_tables(spark, src, f"{workdir}/dst", keys, ["picks"],
                                                              tables=list(src)).collect()}
    b = {r.table: r.rows_written for r in replicate_tables(spark, src, f"{workdir}/dst", keys, ["picks"]).collect()}
    assert a == b == {"bins": t.bins.count(), "stock_warehouse": t.stock_warehouse.count()}


def test_patch_upsert_delete(spark):
    target = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y")], "id string, f string, g string")
    patch = spark.createDataFrame([("1", None, "z", ["f"])], "id string, f string, g string, changed array<string>")
    got = {r.id: (r.f, r.g) for r in apply_patch(target, patch, ["id"], ["f", "g"]).collect()}
    assert got == {"1": (None, "x"), "2": ("b", "y")}
    up = upsert(target, spark.createDataFrame([("2", "B", "Y"), ("3", "c", "z")], target.schema), ["id"])
    assert sorted(tuple(r) for r in up.collect()) == [("1", "a", "x"), ("2", "B", "Y"), ("3", "c", "z")]
    keys = spark.createDataFrame([("1",)], "id string")
    left = delete_matching(target, keys, ["id"], F.col("g") == "x").collect()
    assert [r.id for r in left] == ["2"]


def test_product_envelopes_first_occurrence_wins(spark, workdir):
    """Made-up load files: a repeated erpId is a duplicate after its first occurrence."""
    from kirana.plans.catalog import load_products_from_envelope
    import os
    os.makedirs(f"{workdir}/env")
    with open(f"{workdir}/env/a.json", "w") as f:
        f.write('{"data": [{"name": "one", "erpId": "A"}, {"name": "two", "erpId": "B"}, {"name": "again", "erpId": "A"}]}')
    with open(f"{workdir}/env/b.json", "w") as f:
        f.write('{"data": [{"name": "late", "erpId": "B"}, {"erpId": "C"}]}')
    got = sorted((r.erpId, r.name, r.status, r.productId is not None)
                 for r in load_products_from_envelope(spark, f"{workdir}/env").collect())
    assert got == [("A", "again", "duplicate", False), ("A", "one", "ok", True), ("B", "late", "duplicate", False),
                   ("B", "two", "ok", True), ("C", None, "missing_field", False)]


def test_failed_keys_of_a_run_come_in_bounded_lists(spark):
    acks = spark.createDataFrame([("a", i, f"k{i}", 500 if i % 3 else 200, 1.0) for i in range(5, 30)] + [("b", 1, "x", 200, 2.0)],
                                 "run string, seq long, key string, status int, seconds double")
    rows = delivery_stats(acks, most=10).orderBy("run", "part").collect()
    assert [(r.run, r.part, len(r.failed_keys)) for r in rows] == [("a", 0, 7), ("a", 1, 6), ("a", 2, 4), ("b", 0, 0)]
    assert [k for r in rows for k in r.failed_keys] == [f"k{i}" for i in range(5, 30) if i % 3]
    assert {(r.run, r.successes, r.failures) for r in rows} == {("a", 8, 17), ("b", 1, 0)}
