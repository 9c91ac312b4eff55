"""Explicit schemas of the back-office tables and files.

Ids, barcodes and codes are strings (barcodes may start with 0); money is
decimal(18,2), quantities decimal(18,3); timestamps are timestamp_ntz holding UTC
wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 3)
PCT = T.DecimalType(5, 2)

PERSON = T.StructType([T.StructField("id", S), T.StructField("name", S), T.StructField("phone_number", S)])

BUCKETS = ["sk_inwarding", "sk_putaway_in_progress", "sk_hold_reverse_putaway_qty", "sk_in_shelf",
           "sk_reserved", "sk_picked", "sk_out_for_delivery", "discrepancy"]


def _st(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLES: dict[str, T.StructType] = {
    "stores": _st(("store_id", S), ("store_name", S), ("abbreviation", S), ("city", S), ("state_code", S),
                  ("lat", D), ("lng", D), ("supply_warehouse", S), ("tcs_applicable", I),
                  ("area_manager", PERSON), ("sae_details", PERSON), ("store_status", S), ("opened_on", TS)),
    "alias_info": _st(("alias", S), ("alias_name", S), ("cat_2", S), ("cat_3", S), ("brands", S),
                      ("mx", D), ("visibility", D)),
    "product_details": _st(("product_code", S), ("product_identifier", S), ("picking_category", S),
                           ("spa_bundle", L)),
    "stock_warehouse": _st(("product_code", S), ("mrp", D), ("selling_price", D), ("category", S),
                           ("warehouse", S), ("actual_qty", D), ("batch_no", S)),
    "app_products": _st(("id", S), ("erpId", S), ("name", S), ("description", S), ("brand", S),
                        ("categories", T.ArrayType(S)), ("showInApp", B), ("showInAppList", B),
                        ("createdAt", TS)),
    "app_variants": _st(("id", S), ("productId", S), ("erpId", S), ("barcode", S), ("mrp", MONEY),
                        ("sellingPrice", MONEY), ("bundleQty", L), ("maxQty", L), ("pickingCategory", S),
                        ("updatedAt", TS)),
    "erp_items": _st(("item_code", S), ("item_name", S), ("item_group", S), ("has_variants", I),
                     ("variant_of", S), ("barcode", S), ("gst_percentage", PCT), ("product_id_sp", S),
                     ("variant_id_sp", S), ("disabled", I), ("description", S)),
    "item_prices": _st(("name", S), ("item_code", S), ("price_list", S), ("customer", S),
                       ("price_list_rate", MONEY), ("currency", S), ("modified", TS)),
    "billing_docs": _st(("name", S), ("doctype", S), ("customer", S), ("creation", TS), ("modified", TS),
                        ("posting_date", TS), ("docstatus", I), ("is_return", I), ("delivery_challan", S),
                        ("dsd_reference", S), ("net_total", MONEY), ("grand_total", MONEY),
                        ("tcs_amount", MONEY), ("recon_completed", I), ("set_warehouse", S), ("remarks", S)),
    "billing_lines": _st(("name", S), ("parent", S), ("parenttype", S), ("idx", I), ("item_code", S),
                         ("qty", QTY), ("rate", MONEY), ("retail_rate", MONEY), ("gst_percentage", PCT),
                         ("amount", MONEY), ("net_amount", MONEY), ("container", S), ("item_request", S)),
    "bins": _st(("name", S), ("warehouse", S), ("item_code", S), *[(b, QTY) for b in BUCKETS],
                ("modified", TS)),
    "picks": _st(("pick_id", S), ("seq", L), ("picked_at", TS), ("received_at", TS), ("container", S),
                 ("item", S), ("item_name", S), ("requested_product_code", S), ("item_request", S),
                 ("qty", QTY), ("picked", QTY), ("destination_type", S), ("destination", S),
                 ("container_status", S), ("picker", S), ("picking_status", S), ("number_of_packages", I),
                 ("express_checkout", S), ("source_warehouse", S), ("sk_block", S), ("item_mrp", MONEY),
                 ("session", S)),
}

# Documents and files that people and other systems send in, and stock as the app shows it.
INTAKE_TABLES: dict[str, T.StructType] = {
    "office_docs": _st(("name", S), ("doctype", S), ("product_code", S), ("destination", S), ("creation", TS),
                       ("picking_status", S), ("picklist_name", S), ("tr_category", S), ("raised_by", S),
                       ("product_id", S), ("subject", S), ("productLevel", S), ("locationLevel", S),
                       ("maxLimit", T.StructType([T.StructField("value", L)]))),
    "variant_file": _st(("row_no", L), ("alias", S), ("barcode", S), ("erpId", S), ("mrp", S), ("selling_price", S),
                        ("max_qty", S), ("bundle_quantity", S), ("picking_category", S)),
    "posting_receipts": _st(("receipt_id", S), ("posted_at", TS), ("receipt", S)),
    "app_inventory": _st(("variantId", S), ("warehouse", S), ("itemCode", S), ("erpId", S), ("availableQty", QTY),
                         ("reservedQty", QTY)),
}

# Tables whose first column is a unique key (upserts use it).
KEYED_TABLES = {name: [schema.fields[0].name] for name, schema in TABLES.items() if name not in
                ("product_details", "stock_warehouse", "picks")}

# Files exchanged with people and other systems; every CSV has a header row.
# A file's row order is not observable once it is split over tasks, so files whose rules
# depend on order ("the last row wins") carry their row number in a ``seq`` column.
STOCK_REVERSAL_FILE = _st(("item_code", S), ("qty", QTY), ("seq", L))   # by position
CATEGORY_MAPPING_FILE = _st(("product_code", S), ("category", S), ("seq", L))  # by position
BUNDLE_FILE = _st(("id", S), ("product_id", S), ("bundle_qty", S))      # by name; bundle_qty parsed later
ORDER_LINES_FILE = _st(("store", S), ("order_id", S), ("product_id", S), ("quantity", S))  # by position
EXPORT_FILE = _st(("order_lines", S))                                   # first column: JSON map per order
ROSTER_FILE = _st(("store_name", S), ("store_id", S), ("am", S), ("am_ph", S), ("am_id", S),
                  ("sae", S), ("sae_ph", S), ("sae_id", S))              # by name

RULES = _st(("productLevel", S), ("locationLevel", S), ("maxLimit", T.StructType([T.StructField("value", L)])))
ISSUES = _st(("name", S), ("raised_by", S), ("product_id", S), ("subject", S))
ORDER_LINES = _st(("store", S), ("order_id", S), ("product_id", S), ("requestedQuantity", L), ("stockOrderType", S))
ITEM_REQUESTS = _st(("name", S), ("product_code", S), ("picking_status", S), ("picklist_name", S),
                    ("tr_category", S), ("destination", S))
ACKS = _st(("run", S), ("seq", L), ("key", S), ("status", I), ("seconds", T.DecimalType(18, 6)))
