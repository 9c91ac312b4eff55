"""Jobs that write state are safe to rerun: nothing is applied twice."""

import os

from pyspark.sql import functions as F

from kirana.plans import backfills, billing, catalog, picking, stores
from kirana.sources import Tables
from kirana.sources.replicate import replicate_tables
from tests.builders import D, table


def test_price_correction_rerun_writes_nothing(spark, sf001, workdir):
    t = Tables(spark, sf001)
    first = billing.run_price_correction(spark, t, workdir)
    n = first.count()
    assert n > 0
    docs_before = spark.read.parquet(f"{workdir}/documents").count()
    second = billing.run_price_correction(spark, t, workdir)
    assert second.count() == 0
    assert spark.read.parquet(f"{workdir}/documents").count() == docs_before == 2 * n


def test_price_correction_completes_a_stopped_run(spark, sf001, workdir):
    t = Tables(spark, sf001)
    whole = billing.run_price_correction(spark, t, f"{workdir}/whole")
    docs = spark.read.parquet(f"{workdir}/whole/documents")
    first = docs.agg(F.min("doc_name")).first()[0]
    docs.where(F.col("doc_name") != first).write.parquet(f"{workdir}/stopped/documents")     # one short, and no ledger
    rest = billing.run_price_correction(spark, t, f"{workdir}/stopped")
    assert sorted(rest.collect()) == sorted(whole.collect())
    billing.run_price_correction(spark, t, f"{workdir}/stopped")
    for part in ("documents", "rejects", "ledger"):
        assert spark.read.parquet(f"{workdir}/stopped/{part}").count() == spark.read.parquet(f"{workdir}/whole/{part}").count()


def test_sku_batches_take_up_new_and_changed_products(spark, workdir):
    class Shop:
        app_variants = table(spark, "app_variants", [])

        def __init__(self, **names):
            self.app_products = table(spark, "app_products", [{"id": i, "name": n} for i, n in names.items()])

    def send(**names):
        return [(r.batch, r.first_sku, r.last_sku) for r in catalog.sku_outbox_job(spark, Shop(**names), f"{workdir}/skus", 2).orderBy("batch").collect()]

    assert send(b="B", c="C", d="D") == [(1, "b", "c"), (2, "d", "d")]
    assert send(b="B", c="C", d="D") == []
    assert send(a="A", b="B", c="new", d="D") == [(3, "a", "c")]
    assert send(a="A", b="B", c="C", d="D") == [(4, "c", "c")]            # changed back
    assert send(a="A", b="B", c="C", d="D") == []


def test_changed_skus_compare_with_the_last_accepted_record(spark, workdir):
    now = spark.createDataFrame([("1", "a", 1), ("2", "a", 1), ("3", None, 1), ("4", "a", 1)], "sku_code string, d string, n int")
    accepted = spark.createDataFrame([("1", "a", 1, 1), ("1", "b", 1, 2), ("2", "b", 2, 1), ("2", "a", 1, 2), ("3", "x", 2, 1)],
                                     "sku_code string, d string, n int, run int")
    found = catalog.send_changed_skus(now, accepted, f"{workdir}/outbox")
    assert {r.sku_code: (r.action, r.changed) for r in found.collect()} == {"1": ("changed", ["d"]), "3": ("changed", ["d", "n"]), "4": ("new", [])}
    assert spark.read.parquet(f"{workdir}/outbox").count() == 3
    done = accepted.unionByName(now.withColumn("run", F.lit(3)))
    assert catalog.changed_skus(now, done).count() == 0


def test_catalog_sync_rerun_on_own_output_changes_nothing(spark, sf001, workdir):
    totals = {(r.target, r.action): r["count"] for r in catalog.catalog_sync(spark, sf001, f"{workdir}/one").collect()}
    assert totals
    t = Tables(spark, sf001)
    products = spark.read.parquet(f"{workdir}/one/app_products")
    variants = spark.read.parquet(f"{workdir}/one/app_variants")
    items = spark.read.parquet(f"{workdir}/one/erp_items")
    pchg = catalog.mirror_products(catalog.derive_products(t.alias_info), products)
    vchg = catalog.mirror_variants(catalog.derive_variants(t.product_details, t.stock_warehouse, t.alias_info),
                                   variants, products)
    assert pchg.count() == 0
    assert vchg.where(F.col("action") != "reject").count() == 0
    assert catalog.backlink_items(items, variants).count() == 0


def test_replication_goes_on_after_an_interrupted_write(spark, workdir):
    rows = spark.createDataFrame([(1, "a")], "id int, x string")
    assert replicate_tables(spark, {"t": rows}, workdir, {"t": ["id"]}).first().rows_written == 1
    os.makedirs(f"{workdir}/t/v00002/_temporary")                         # as a stopped write leaves it
    more = spark.createDataFrame([(2, "b")], "id int, x string")
    assert replicate_tables(spark, {"t": more}, workdir, {"t": ["id"]}).first().rows_written == 2


def test_stores_off_the_roster_keep_their_staff(spark, workdir):
    person = {"id": "p1", "name": "Old", "phone_number": "1"}
    shops = table(spark, "stores", [{"store_id": s, "store_name": s, "area_manager": person, "sae_details": person} for s in ("S1", "S2")])
    new = shops.where("store_id = 'S1'").withColumn("area_manager", F.lit(None).cast(shops.schema["area_manager"].dataType))
    stores.stores_as_roster(new).write.csv(f"{workdir}/roster", header=True)
    stores.reassign_stores_job(spark, shops, f"{workdir}/roster", f"{workdir}/out")
    after = {r.store_id: (r.area_manager, r.sae_details.id) for r in spark.read.parquet(f"{workdir}/out/stores").collect()}
    assert after["S1"] == (None, "p1") and after["S2"][0].id == "p1"


def test_reloaded_lines_keep_the_last_row_and_every_reject(spark):
    lines = spark.createDataFrame([], "store string, order_id string, product_id string, requestedQuantity bigint, stockOrderType string")
    listed = spark.createDataFrame([("S", "1")], "store string, order_id string")
    rows = [("S", "1", "p", "3"), ("S", "1", "p", "bad"), ("S", "1", "p", "5"), ("S", "1", None, "1")]
    res = backfills.reload_order_lines(lines, listed, spark.createDataFrame(rows, "store string, order_id string, product_id string, quantity string").coalesce(1))
    assert [r.requestedQuantity for r in res["order_lines"].collect()] == [5]
    assert res["rejects"].count() == 2


def test_set_visibility_then_rerun_is_empty(spark, sf001):
    products = Tables(spark, sf001).app_products
    flags = catalog.set_visibility_flags(products)
    from kirana.operators import apply_patch
    after = apply_patch(products, flags, ["id"], ["showInApp", "showInAppList"], changed=None)
    assert catalog.set_visibility_flags(after).count() == 0


def test_released_containers_are_empty_in_the_next_headers(spark):
    headers = spark.createDataFrame([("C1", 3, "Occupied"), ("C2", 4, "Occupied")], "container string, lines bigint, availability_status string")
    after = {r.container: r for r in picking.released_header_table(headers, headers.where("container = 'C1'")).collect()}
    assert (after["C1"].lines, after["C1"].availability_status, after["C1"].is_adhoc, after["C1"].container_weight) == (0, "Free", "No", 0)
    assert (after["C2"].lines, after["C2"].availability_status, after["C2"].is_adhoc) == (4, "Occupied", None)
