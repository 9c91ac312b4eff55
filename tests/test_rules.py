"""Hand-worked cases for the business rules, on rows built in the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from kirana.functions import leading_int, order_cap, variant_key
from kirana.plans import billing, catalog, picking, stores
from tests.builders import D, table, ts


def test_variant_key_strips_trailing_zeros(spark):
    df = spark.createDataFrame([("007", 10.0), ("007", 10.5), ("007", 100.0), ("007", None), (None, 5.0)],
                               "b string, m double")
    got = [r[0] for r in df.select(variant_key("b", "m")).collect()]
    assert got == ["007-10", "007-10.5", "007-100", None, None]


def test_order_cap_floor_in_doubles(spark):
    df = spark.createDataFrame([(350.0, 12, 25.0), (351.0, 12, 25.0), (351.0, 12, None), (400.0, 7, 61.0)],
                               "mrp double, b bigint, d double")
    assert [r[0] for r in df.select(order_cap("mrp", "b", "d")).collect()] == [36, 25, 12, 60]


def test_leading_int_reads_like_parse_int(spark):
    df = spark.createDataFrame([("12.7",), (" 7x",), ("x",), ("",), (None,), ("-3",)], "t string")
    assert [r[0] for r in df.select(leading_int("t")).collect()] == [12, 7, None, None, None, -3]


def test_bundle_from_stocked_barcodes_only(spark):
    details = table(spark, "product_details", [
        {"product_code": "111", "product_identifier": "A", "picking_category": "X", "spa_bundle": 6},
        {"product_code": "222", "product_identifier": "A", "picking_category": "X", "spa_bundle": 24}])
    stock_rows = table(spark, "stock_warehouse", [
        {"product_code": "111", "mrp": 30.0, "selling_price": 28.0, "category": "C", "warehouse": "W",
         "actual_qty": 1.0}])
    alias = table(spark, "alias_info", [{"alias": "A", "alias_name": "a", "mx": 50.0, "visibility": None}])
    out = catalog.derive_variants(details, stock_rows, alias).collect()
    assert [(r.erpId, r.bundleQty, r.maxQty) for r in out] == [("111-30", 6, 18)]


def test_brand_null_equals_empty_and_categories_not_compared(spark):
    src = spark.createDataFrame([("A", "n", "", ["c"], None), ("B", "n", "", ["c"], "X"), ("C", "n", "", ["z"], "")],
                                "erpId string, name string, description string, categories array<string>, brand string")
    app = table(spark, "app_products", [
        {"id": "1", "erpId": "A", "name": "n", "brand": "", "categories": [], "createdAt": ts("2024-01-01")},
        {"id": "2", "erpId": "B", "name": "n", "brand": None, "categories": [], "createdAt": ts("2024-01-01")},
        {"id": "3", "erpId": "C", "name": "n", "brand": None, "categories": ["y"], "createdAt": ts("2024-01-01")}])
    out = {r.erpId: (r.action, r.changed) for r in catalog.mirror_products(src, app).collect()}
    assert out == {"B": ("update", ["brand"])}


def test_correction_pair_amounts_and_excess(spark):
    audit = spark.createDataFrame(
        [("L1", "SI-1", "S1", "I", D("3.000"), D("12.00"), D("15.00"), D("10.00"), D("15.00"), "wrong")],
        "line string, parent string, customer string, item_code string, qty decimal(18,3), rate decimal(18,2), "
        "retail_rate decimal(18,2), list_rate decimal(18,2), list_retail_rate decimal(18,2), status string")
    inv = {r.kind: r.amount for r in billing.correct_invoices(audit).collect()}
    assert inv == {"credit_note": Decimal("-36.00"), "invoice": Decimal("30.00")}
    cn_audit = audit.withColumn("qty", F.lit(D("-3.000")))
    cn = {r.kind: r.amount for r in billing.correct_credit_notes(cn_audit).collect()}
    assert cn == {"credit_note": Decimal("-30.00"), "invoice": Decimal("36.00")}
    orig = billing.per_original(billing.corrections_with_kind(audit, audit.limit(0))).collect()[0]
    assert orig.excess_billed == Decimal("6.00")
    # Law: per original, the two kinds' quantities sum to zero.
    assert sum(r.qty for r in billing.correct_invoices(audit).collect()) == 0


def test_retail_totals_example_and_failed_invoice(spark):
    docs = table(spark, "billing_docs", [
        {"name": "SI-1", "doctype": "Sales Invoice", "docstatus": 1, "is_return": 0, "net_total": D(180)},
        {"name": "SI-2", "doctype": "Sales Invoice", "docstatus": 1, "is_return": 0, "net_total": D(180)},
        {"name": "SI-3", "doctype": "Sales Invoice", "docstatus": 1, "is_return": 0, "net_total": D(5)}])
    line = {"parent": "SI-1", "qty": D(2), "retail_rate": D(118), "gst_percentage": D(18), "amount": D("212.40"),
            "net_amount": D(180)}
    lines = table(spark, "billing_lines", [
        dict(line, name="a"), dict(line, name="b", parent="SI-2"),
        dict(line, name="c", parent="SI-2", gst_percentage=None)])
    got = {r.name: r for r in billing.recompute_retail_totals(docs, lines).collect()}
    ok = got["SI-1"]
    assert (ok.status, ok.retail_net_total, ok.retail_total_taxes_and_charges, ok.retail_grand_total,
            ok.retail_discount_amount) == ("ok", D("200.00"), D("32.40"), D("236.00"), D("-20.00"))
    assert got["SI-2"].status == "failed" and got["SI-2"].retail_net_total is None
    assert got["SI-3"].retail_net_total == D("0.00") and got["SI-3"].retail_discount_amount == D("5.00")


def test_tcs_rounding_half_to_even(spark):
    docs = table(spark, "billing_docs", [
        {"name": "a", "doctype": "Sales Invoice", "customer": "S1", "docstatus": 1, "is_return": 0,
         "creation": ts("2023-06-01"), "tcs_amount": D("100.50")},
        {"name": "b", "doctype": "Sales Invoice", "customer": "S2", "docstatus": 1, "is_return": 0,
         "creation": ts("2023-06-01"), "tcs_amount": D("101.50")}])
    st = table(spark, "stores", [{"store_id": "S1", "abbreviation": "AB"}])
    got = {r.customer: (r.grand_total_new, r.rounded_grand_total, r.reference)
           for r in billing.tcs_reversal_notes(docs, st).collect()}
    assert got == {"S1": (D("-130.50"), -130, "TCS reversal FY24 AB"), "S2": (D("-131.50"), -132, None)}


def test_local_window_edges(spark):
    docs = table(spark, "billing_docs", [
        {"name": "in", "doctype": "Sales Invoice", "creation": ts("2024-01-09 18:30:00"), "docstatus": 1,
         "is_return": 0, "grand_total": D(1)},
        {"name": "out", "doctype": "Sales Invoice", "creation": ts("2024-01-11 18:30:00"), "docstatus": 1,
         "is_return": 0, "grand_total": D(1)}])
    assert billing.documents_in_local_window(docs).collect()[0].documents == 1


def test_waves_never_put_one_alias_twice_in_a_batch(spark):
    variants = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("a3", "A"), ("b1", "B"), ("b2", "B"), ("c1", "C")],
                                     "erpId string, alias string")
    from kirana.operators import running_totals
    v = variants.join(variants.groupBy("alias").count().withColumnRenamed("count", "group_size"), "alias")
    v = running_totals(v, ["alias"], [F.col("erpId").desc()], {}, position="wave")
    got = {r.erpId: r.wave for r in v.collect()}
    assert got == {"a3": 1, "a2": 2, "a1": 3, "b2": 1, "b1": 2, "c1": 1}


def _pick(pid, seq, dest, item="I-1", req="P", qty=10, picked=7, container="C1", block="K"):
    return {"pick_id": pid, "seq": seq, "container": container, "destination": dest, "sk_block": block, "item": item,
            "requested_product_code": req, "item_request": "R1", "qty": D(qty), "picked": D(picked),
            "picked_at": ts("2024-01-01 10:00:00"), "express_checkout": "0"}


def test_picks_follow_container_state(spark):
    items = table(spark, "erp_items", [{"item_code": "I-1", "has_variants": 0, "variant_of": "P"},
                                       {"item_code": "P", "has_variants": 1}])
    picks = table(spark, "picks", [
        _pick("a", 1, "S1", item="P"),       # template: rejected, state stays empty
        _pick("b", 2, "S2"),                 # first accepted: container goes to S2
        _pick("c", 3, "S1"),                 # other destination
        _pick("d", 4, "S2", block="Z"),      # other block
        _pick("e", 5, "S2", qty=10, picked=10),  # same request again
        _pick("e", 5, "S2", qty=10, picked=10)])  # client retry of the same submission
    got = {r.pick_id: r.status for r in picking.validate_picks(picks, items).collect()}
    assert got == {"a": "template", "b": "accepted", "c": "destination", "d": "block", "e": "accepted"}
    lines = picking.container_lines(picking.accepted_picks(picks, items)).collect()
    assert [(r.qty, r.requested_qty) for r in lines] == [(D(10), D(10))]


def test_build_users_first_name_and_store_order(spark):
    st = table(spark, "stores", [
        {"store_id": "s1", "sae_details": ("x1", "N1", "99")},
        {"store_id": "s2", "sae_details": ("x1", "N2", "99")},
        {"store_id": "s3", "sae_details": ("x1", None, "98")}])
    got = {r.phone: (r.name, r.stores) for r in stores.build_users(st).collect()}
    assert got == {"+9199": ("N1", ["s1", "s2"]), "+9198": (None, ["s3"])}
