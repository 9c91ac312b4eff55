"""More hand-worked cases: repricing, audit candidates, moves and rejects, releases,
limit backfills and order-line reloads. All rows are made up for the tests."""

from pyspark.sql import functions as F

from kirana.plans import backfills, billing, catalog, picking
from kirana.schemas import ORDER_LINES, RULES
from tests.builders import D, table, ts

FPP, RSP = "Franchisee Purchase Price", "Retail Sale Price"


def _prices(spark, item="I", rate=10, retail=15):
    return table(spark, "item_prices", [
        {"name": "p1", "item_code": item, "price_list": FPP, "price_list_rate": D(rate), "modified": ts("2023-01-01")},
        {"name": "p2", "item_code": item, "price_list": RSP, "price_list_rate": D(retail),
         "modified": ts("2023-01-01")}])


def test_reprice_unreconciled_note_and_skip_untracked(spark):
    docs = table(spark, "billing_docs", [
        {"name": "DN-1", "doctype": "Delivery Note", "customer": "S", "creation": ts("2024-02-01"),
         "recon_completed": 0},
        {"name": "DN-2", "doctype": "Delivery Note", "customer": "S", "creation": ts("2024-02-01"),
         "recon_completed": None}])
    lines = table(spark, "billing_lines", [
        {"name": "a", "parent": "DN-1", "item_code": "I", "qty": D(2), "rate": D(12), "retail_rate": D(15),
         "amount": D(24)},
        {"name": "b", "parent": "DN-2", "item_code": "I", "qty": D(2), "rate": D(12), "retail_rate": D(15),
         "amount": D(24)}])
    items = table(spark, "erp_items", [{"item_code": "I", "gst_percentage": D(5)}])
    moved = billing.moved_lines(billing.reprice_lines(billing.reprice_selection(docs), lines, _prices(spark), items)).collect()
    assert [(r.line, r.new_rate, r.gst_percentage) for r in moved] == [("a", D(10), D(5))]
    tot = billing.reprice_totals(docs, lines, _prices(spark), items).collect()
    assert [(r.note, r.before, r.after, r.delta) for r in tot] == [("DN-1", D(24), D(20), D(4))]


def test_invoice_in_both_lists_once_and_returns_only_in_credit_audit(spark):
    docs = table(spark, "billing_docs", [
        {"name": "DN-1", "doctype": "Delivery Note", "customer": "S", "creation": ts("2024-02-01")},
        {"name": "SI-1", "doctype": "Sales Invoice", "customer": "S", "creation": ts("2024-02-02"), "is_return": 0,
         "delivery_challan": "DN-1", "dsd_reference": " "},
        {"name": "CN-1", "doctype": "Sales Invoice", "customer": "S", "creation": ts("2024-02-02"), "is_return": 1,
         "delivery_challan": "DN-1"},
        {"name": "SI-2", "doctype": "Sales Invoice", "customer": "S", "creation": ts("2024-02-02"), "is_return": 0,
         "dsd_reference": ""}])
    line = {"item_code": "I", "qty": D(1), "rate": D(12), "retail_rate": D(15)}
    lines = table(spark, "billing_lines", [dict(line, name="a", parent="SI-1"), dict(line, name="b", parent="CN-1"),
                                           dict(line, name="c", parent="SI-2")])
    inv = billing.audit_invoice_prices(docs, lines, _prices(spark)).collect()
    cn = billing.audit_credit_note_prices(docs, lines, _prices(spark)).collect()
    assert [r.line for r in inv] == ["a"]
    assert [r.line for r in cn] == ["b"]


def test_variant_move_carries_old_product_and_unknown_alias_rejects(spark):
    src = spark.createDataFrame([("111-30", "111", 30.0, "A", 6, 18, "X", 28.0),
                                 ("222-30", "222", 30.0, "ZZ", 6, 18, "X", 28.0)],
                                "erpId string, barcode string, mrp double, alias string, bundleQty bigint, "
                                "maxQty bigint, pickingCategory string, sellingPrice double")
    products = table(spark, "app_products", [{"id": "P-new", "erpId": "A", "name": "a", "createdAt": ts("2024-01-01")}])
    variants = table(spark, "app_variants", [
        {"id": "V1", "productId": "P-old", "erpId": "111-30", "barcode": "111", "mrp": D(30), "sellingPrice": D(28),
         "bundleQty": 6, "maxQty": 18, "pickingCategory": "X", "updatedAt": ts("2024-01-01")}])
    got = {r.erpId: r for r in catalog.mirror_variants(src, variants, products).collect()}
    assert (got["111-30"].action, got["111-30"].oldProductId, got["111-30"].productId, got["111-30"].changed) == \
        ("move", "P-old", "P-new", ["productId"])
    assert got["222-30"].action == "reject"
    applied = catalog.apply_variant_changes(variants, catalog.mirror_variants(src, variants, products),
                                            F.lit("2025-01-01").cast("timestamp_ntz"))
    again = catalog.mirror_variants(src, applied, products).collect()
    assert [r.action for r in again] == ["reject"]


def test_release_only_listed_containers(spark):
    heads = spark.createDataFrame([("C1", "s", "In Use", "Store", "S1", "p", "W", "K", 2, ts("2025-02-01")),
                                   ("C2", "s", "In Use", "Store", "S2", "p", "W", "K", 1, ts("2025-03-02"))],
                                  "container string, session string, availability_status string, "
                                  "destination_type string, destination string, picker string, "
                                  "source_warehouse string, sk_block string, lines bigint, picked_at timestamp_ntz")
    rel = picking.release_containers(heads, "2025-03-01 00:00:00").collect()
    assert [(r.container, r.availability_status, r.is_adhoc, r.lines_removed) for r in rel] == \
        [("C1", "Free", "No", 2)]
    after = {r.container: r for r in picking.released_header_table(heads, picking.release_containers(
        heads, "2025-03-01 00:00:00")).collect()}
    assert after["C1"].destination is None and after["C1"].availability_status == "Free"
    assert after["C2"].destination == "S2"


def test_raise_limits_to_floor_only_for_store_rules(spark):
    rules = spark.createDataFrame([("P", "STORE#1", (10,)), ("P", "STORE#2", (50,)), ("P", "STORE#3", None),
                                   ("P", "WH#1", (10,)), ("Q", "STORE#1", (5,))], RULES)
    got = backfills.raise_rule_limits(rules, "P", 40).collect()
    assert [(r.locationLevel, r.old_limit, r.maxLimit.value) for r in got] == [("STORE#1", 10, 40)]


def test_reload_removes_only_automatic_lines_of_listed_orders(spark):
    lines = spark.createDataFrame([("S", "O1", "A", 5, "ARS"), ("S", "O1", "B", 3, "MANUAL"), ("S", "O2", "A", 1, "ARS")],
                                  ORDER_LINES)
    listed = spark.createDataFrame([("S", "O1")], "store string, order_id string")
    new = spark.createDataFrame([("S", "O1", "C", "7.9"), ("S", "O1", "D", "x")],
                                "store string, order_id string, product_id string, quantity string")
    res = backfills.reload_order_lines(lines, listed, new)
    got = sorted(tuple(r) for r in res["order_lines"].collect())
    assert got == [("S", "O1", "B", 3, "MANUAL"), ("S", "O1", "C", 7, "ARS"), ("S", "O2", "A", 1, "ARS")]
    assert [r.product_id for r in res["rejects"].collect()] == ["D"]


def test_split_rejects_keeps_every_row(spark):
    from kirana.operators import split_rejects
    df = spark.createDataFrame([(1, None), (2, "x"), (-1, "y")], "q int, s string")
    ok, bad = split_rejects(df, [("negative", F.col("q") < 0), ("no_s", F.col("s").isNull())])
    assert ok.count() + bad.count() == 3
    assert sorted((r.q, r.reject_reason) for r in bad.collect()) == [(-1, "negative"), (1, "no_s")]
