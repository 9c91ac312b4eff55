"""Tables that are changed in part: what a change rewrites, and what happens when it is stopped."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from kirana.plans.billing import RetailTotals, recompute_retail_totals
from kirana.sources import Tables
from kirana.sources.keyed import KeyedTable

COLUMNS = "id bigint, city string, size bigint"


def files(table):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table.rows}/part=*/*.parquet")}


def rows(table):
    return sorted(tuple(r) for r in table.read().collect())


@pytest.fixture()
def table(spark, workdir):
    start = spark.range(200).select("id", F.lit("old").alias("city"), (F.col("id") * 2).alias("size"))
    made = KeyedTable(spark, f"{workdir}/table", start.schema, ["id"], parts=16)
    made.create(start)
    made.create(start.limit(1))         # it exists
    return made


def test_changes_give_the_same_rows_as_on_a_whole_table(spark, table):
    new = spark.createDataFrame([(3, "new", 1), (500, None, None)], COLUMNS)
    table.upsert(new, ["id"])
    table.patch(spark.createDataFrame([(4, None, 9, ["city"])], COLUMNS + ", changed array<string>"), ["id"], ["city", "size"])
    table.delete(spark.createDataFrame([(5,), (6,)], "id bigint"), ["id"], F.col("size") == 10)
    expected = {i: (i, "old", 2 * i) for i in range(200) if i != 5} | {3: (3, "new", 1), 500: (500, None, None), 4: (4, None, 8)}
    assert {r[0]: r for r in rows(table)} == expected and len(rows(table)) == 200


def test_only_touched_folders_are_rewritten(spark, sf001, workdir):
    bins = Tables(spark, sf001).bins
    table = KeyedTable(spark, f"{workdir}/bins", bins.schema, ["name"], parts=50)
    table.create(bins)
    before = files(table)
    few = bins.where(table.part().isin(7, 8)).limit(bins.count() // 100).withColumn("sk_picked", F.lit(1).cast("decimal(18,3)"))
    touched = table.upsert(few, ["name"])
    after = files(table)
    assert set(touched) <= {7, 8}
    assert {f.split("part=")[1].split("/")[0] for f in before.keys() ^ after.keys()} == {str(p) for p in touched}
    assert all(after[f] == t for f, t in before.items() if f in after)
    assert table.read().count() == bins.count()
    assert table.read().where("sk_picked = 1").count() >= few.count()


def test_a_folder_can_lose_all_its_rows(spark, table):
    table.delete(table.read(), ["id"])
    assert rows(table) == []
    table.upsert(spark.createDataFrame([(1, "back", 1)], COLUMNS), ["id"])
    assert rows(table) == [(1, "back", 1)]


def test_a_stopped_change_is_completed_once(spark, table, monkeypatch):
    before = rows(table)

    def stop(self, stored):
        raise RuntimeError("stopped")

    change = spark.createDataFrame([(1, "new", 0)], COLUMNS)
    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_overwrite", stop)
        with pytest.raises(RuntimeError):
            table.upsert(change, ["id"])
    os.makedirs(f"{table.path}/changes/00000002-short/_temporary")      # stopped before it counted
    again = KeyedTable(spark, table.path, table.schema, ["id"], parts=16)
    assert rows(again) == sorted([(1, "new", 0)] + [r for r in before if r[0] != 1])
    assert again.changes() == ["change"]
    again.upsert(spark.createDataFrame([(1, "newer", 0)], COLUMNS), ["id"])
    assert rows(again)[1] == (1, "newer", 0)


def test_copies_write_only_ranges_that_differ(spark, workdir):
    source = spark.range(1000).select("id", F.when(F.col("id") % 7 > 0, F.lit("x")).alias("city"), F.lit(None).cast("bigint").alias("size"))
    table = KeyedTable(spark, f"{workdir}/copy", source.schema, ["id"], parts=64)
    table.create(source)
    assert table.copy_from(source, ["id"]) == []
    changed = source.withColumn("city", F.when(F.col("id") < 10, F.lit("new")).otherwise(F.col("city")))
    expected = {r.p for r in source.where("id < 10").select(table.part().alias("p")).collect()}
    before = files(table)
    assert set(table.copy_from(changed, ["id"])) == expected
    assert {int(f.split("part=")[1].split("/")[0]) for f in before.keys() ^ files(table).keys()} == expected
    assert rows(table) == sorted(tuple(r) for r in changed.collect())
    swapped = changed.select("id", F.lit(None).cast("string").alias("city"), F.when(F.col("city") == "x", 1).cast("bigint").alias("size"))
    assert len(table.copy_from(swapped, ["id"])) == 64


def test_retail_totals_follow_changed_lines(spark, sf001, workdir):
    t = Tables(spark, sf001)
    lines = t.billing_lines
    kept = RetailTotals(spark, f"{workdir}/retail")
    kept.start(lines)
    pick = F.pmod(F.xxhash64("name"), F.lit(20))
    gone, changed = lines.where(pick == 0), lines.where(pick == 1)
    new = lines.where(pick == 2).withColumn("name", F.concat("name", F.lit("-new")))
    repriced = changed.withColumns({"retail_rate": F.when(F.col("idx") > 1, F.col("retail_rate") + 1), "amount": F.col("amount") + 2})
    for _ in range(2):                      # the second time, the change is known
        kept.update(gone.union(changed), repriced.union(new), "monday")
    now = lines.where(pick > 1).union(repriced).union(new)
    expected = sorted(map(repr, recompute_retail_totals(t.billing_docs, now).collect()))
    assert sorted(map(repr, kept.totals(t.billing_docs).collect())) == expected
    assert expected != sorted(map(repr, recompute_retail_totals(t.billing_docs, lines).collect()))
