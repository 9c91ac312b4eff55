"""Replenishment: proposed order lines, free stock shared out among drafts, and order lines
replaced from a file as far as there is stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import delete_matching, keep_last, running_totals, salted_lookup
from kirana.session import cut_lineage, new_run_dir
from kirana.sources import Tables, write_table

DN = "Delivery Note"
AUTO_TYPE = "ARS"
WEEKS, PERIOD_END = 4, "2025-04-01 00:00:00"


def free_quantity() -> Column:
    """What a bin can still give: shelf stock less reservations."""
    return F.coalesce("sk_in_shelf", F.lit(0)) - F.coalesce("sk_reserved", F.lit(0))


def propose_replenishment(docs: DataFrame, lines: DataFrame, variants: DataFrame, end: str = PERIOD_END, weeks: int = WEEKS) -> DataFrame:
    """A week's order per store and item from what was delivered in the ``weeks`` before ``end`` (UTC): the mean
    week, rounded up to whole bundles, within the bundles that the order cap leaves room for."""
    until = F.lit(end).cast("timestamp_ntz")
    notes = docs.where((F.col("doctype") == DN) & (F.col("docstatus") == 1) & (F.col("creation") < until)
                       & (F.col("creation") >= until - F.expr(f"INTERVAL {7 * weeks} DAYS"))).select(F.col("name").alias("parent"), F.col("customer").alias("store"))
    delivered = (lines.select("parent", "item_code", "qty").join(notes, "parent").groupBy("store", "item_code")
                 .agg(F.sum("qty").cast("decimal(28,3)").alias("delivered_qty")).where("delivered_qty > 0"))
    current = keep_last(variants.where("erpId is not null").select(F.col("erpId").alias("item_code"), F.col("productId").alias("product_id"), "bundleQty", "maxQty", "updatedAt", "id"),
                        ["item_code"], ["updatedAt", "id"])
    bundle = F.greatest(F.coalesce("bundleQty", F.lit(1)), F.lit(1))
    sized = delivered.join(current, "item_code").withColumns({
        "_bundle": bundle.cast("decimal(19,0)"), "_thousandths": (F.col("delivered_qty") * 1000).cast("decimal(31,0)")})
    # in whole numbers, so that no quotient is rounded before it is rounded up
    needed = F.expr(f"(_thousandths + {1000 * weeks} * _bundle - 1) div ({1000 * weeks} * _bundle)")
    fitting = F.expr("greatest(maxQty, 0) div _bundle")
    limited = F.when(F.col("maxQty").isNull(), needed).otherwise(F.least(needed, fitting))
    return sized.select("store", "item_code", "product_id", "delivered_qty", (limited * F.col("_bundle")).cast("bigint").alias("order_qty"))


def allocate_stock(docs: DataFrame, lines: DataFrame, bins: DataFrame) -> DataFrame:
    """Free stock per warehouse and item for the lines of draft delivery notes, oldest note first. What earlier
    lines want is a running total, so a staple item is shared out in many tasks."""
    notes = docs.where((F.col("doctype") == DN) & (F.col("docstatus") == 0)).select(
        F.col("name").alias("note"), F.col("set_warehouse").alias("warehouse"), "creation")
    wanted = lines.select(F.col("name").alias("line"), F.col("parent").alias("note"), "item_code", "qty").join(notes, "note").withColumn(
        "_want", F.greatest("qty", F.lit(0)).cast("decimal(28,3)"))
    ranked = running_totals(wanted, ["warehouse", "item_code"], ["creation", "note", "line"], {"_want": "_upto"}, position=None)
    free = bins.groupBy("warehouse", "item_code").agg(F.greatest(F.sum(free_quantity()), F.lit(0)).cast("decimal(28,3)").alias("_free"))
    left = F.coalesce("_free", F.lit(0)) - (F.col("_upto") - F.col("_want"))
    shared = cut_lineage(salted_lookup(ranked, free, ["warehouse", "item_code"]).withColumn(
        "allocated_qty", F.greatest(F.least("_want", left), F.lit(0)).cast("decimal(28,3)")))
    complete = shared.groupBy("note").agg(F.bool_and(F.col("allocated_qty") == F.col("_want")).alias("note_complete"))
    return shared.join(complete, "note").select("line", "note", "warehouse", "item_code", "qty", "allocated_qty", "note_complete")


def restock_orders(order_lines: DataFrame, file: DataFrame, stores: DataFrame, items: DataFrame, bins: DataFrame) -> dict[str, DataFrame]:
    """Replace the automatic lines of the orders in a file (store, order_id, product_code, quantity, seq, pick_id).

    A row is refused if its store's supply warehouse has no free stock of any variant of the product. Of
    several rows for one order and product the last by seq and pick_id counts. Every order in the file loses
    its old automatic lines, even if all its rows are refused. Returns the next ``order_lines`` and the ``refused``
    rows with their reason.
    """
    variants = items.where("variant_of is not null").select("item_code", F.col("variant_of").alias("product_code"))
    free = (bins.select("warehouse", "item_code", free_quantity().alias("free")).join(variants, "item_code")
            .groupBy("warehouse", "product_code").agg(F.sum("free").alias("_free")))
    supplied = file.join(stores.select(F.col("store_id").alias("store"), F.col("supply_warehouse").alias("warehouse")), "store", "left")
    checked = cut_lineage(salted_lookup(supplied, free, ["warehouse", "product_code"]).withColumn("_ok", F.coalesce(F.col("_free") > 0, F.lit(False))))
    new = keep_last(checked.where("_ok"), ["store", "order_id", "product_code"], ["seq", "pick_id"]).select(
        "store", "order_id", "product_code", F.lit(AUTO_TYPE).alias("stock_order_type"), F.col("quantity").alias("requested_qty"))
    kept = delete_matching(order_lines, file, ["store", "order_id"], F.col("stock_order_type") == AUTO_TYPE)
    return {"order_lines": kept.unionByName(new), "refused": checked.where("not _ok").select(*file.columns, F.lit("no_stock").alias("reason"))}


def restock_orders_job(order_lines: DataFrame, file: DataFrame, t: Tables, out: str) -> DataFrame:
    """Write the next order lines and the refused rows; returns the lines of the orders in the file."""
    res = restock_orders(order_lines, file, t.stores, t.erp_items, t.bins)
    write_table(res["refused"], f"{out}/refused")
    lines = write_table(res["order_lines"], f"{out}/order_lines")
    return lines.join(file, ["store", "order_id"], "left_semi").select("store", "order_id", "product_code", "stock_order_type", "requested_qty")


# ---------------------------------------------------------------- entry points

def run_propose_replenishment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return propose_replenishment(t.billing_docs, t.billing_lines, t.app_variants)


def run_allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return write_table(allocate_stock(t.billing_docs, t.billing_lines, t.bins), f"{new_run_dir(spark, 'allocated_stock')}/lines")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PROPOSE_REPLENISHMENT_SQL = """
WITH d AS (SELECT customer AS store, item_code, CAST(sum(qty) AS DECIMAL(28,3)) AS q FROM billing_lines l JOIN billing_docs b ON b.name = l.parent
           WHERE doctype = 'Delivery Note' AND docstatus = 1 AND creation >= TIMESTAMP '2025-03-04' AND creation < TIMESTAMP '2025-04-01'
           GROUP BY ALL HAVING sum(qty) > 0),
v AS (SELECT DISTINCT ON (erpId) erpId, productId, greatest(coalesce(bundleQty, 1), 1) AS b, maxQty FROM app_variants ORDER BY erpId, updatedAt DESC, id DESC),
n AS (SELECT d.*, productId, b, maxQty, CAST(q * 1000 AS HUGEINT) AS m FROM d JOIN v ON erpId = item_code),
o AS (SELECT *, (m + 4000 * b - 1) // (4000 * b) * b AS need, greatest(maxQty, 0) // b * b AS cap FROM n)
SELECT store, item_code, productId AS product_id, q AS delivered_qty,
       CAST(CASE WHEN maxQty IS NULL THEN need ELSE least(need, cap) END AS BIGINT) AS order_qty FROM o
"""

ALLOCATE_STOCK_SQL = """
WITH w AS (SELECT l.name AS line, parent AS note, set_warehouse AS warehouse, item_code, qty, greatest(qty, 0) AS want, creation
           FROM billing_lines l JOIN billing_docs d ON d.name = l.parent WHERE doctype = 'Delivery Note' AND docstatus = 0),
f AS (SELECT warehouse, item_code, greatest(sum(coalesce(sk_in_shelf, 0) - coalesce(sk_reserved, 0)), 0) AS free FROM bins GROUP BY ALL),
r AS (SELECT w.*, coalesce(free, 0) - coalesce(sum(want) OVER (PARTITION BY warehouse, item_code ORDER BY creation, note, line
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rest FROM w LEFT JOIN f USING (warehouse, item_code)),
a AS (SELECT *, greatest(least(want, rest), 0) AS got FROM r)
SELECT line, note, warehouse, item_code, qty, CAST(got AS DECIMAL(28,3)) AS allocated_qty, bool_and(got = want) OVER (PARTITION BY note) AS note_complete FROM a
"""
