"""Following goods and documents: item requests from store to bill, returns to the invoices they
credit, how long stock lasts, and stock published wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.sources import Tables


def request_fulfilment_by_store(office_docs: DataFrame, picks: DataFrame, docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Item requests per store, and how many of them were picked, delivered and billed."""
    requests = office_docs.where("doctype = 'Item Request'").select(F.col("name").alias("item_request"), "destination")
    picked = picks.where("picked > 0").select("item_request").distinct().withColumn("picked", F.lit(1))
    billed = (docs.where("doctype = 'Sales Invoice' and docstatus = 1 and is_return = 0 and delivery_challan is not null")
              .select(F.col("delivery_challan").alias("parent")).distinct().withColumn("billed", F.lit(1)))
    notes = (docs.where("doctype = 'Delivery Note' and docstatus = 1").select(F.col("name").alias("parent"))
             .join(billed, "parent", "left"))
    delivered = (lines.where("item_request is not null").select("item_request", "parent").join(notes, "parent")
                 .groupBy("item_request").agg(F.lit(1).alias("delivered"), F.max("billed").alias("billed")))
    return (requests.join(picked, "item_request", "left").join(delivered, "item_request", "left")
            .groupBy("destination").agg(F.count(F.lit(1)).alias("requests"), *[F.count(c).alias(c) for c in ("picked", "delivered", "billed")]))


def trace_returns_to_invoices(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest earlier invoice line for the item.

    Lines are matched in order of time within a day, and the days' last invoice lines are carried
    over to later days, so even one customer's only item is split over as many tasks as days.
    """
    heads = docs.where("doctype = 'Sales Invoice' and docstatus = 1 and is_return in (0, 1)").select(
        F.col("name").alias("parent"), "customer", "creation", "is_return")
    day = ["customer", "item_code", "day"]
    moves = (lines.select(F.col("name").alias("line"), "parent", "item_code", "qty", "rate").join(heads, "parent")
             .withColumn("day", F.to_date("creation"))
             .withColumn("billed", F.when(F.col("is_return") == 0, F.struct("creation", "line", "parent", "rate"))))
    so_far = Window.partitionBy(*day).orderBy("creation", "is_return", "line")
    returned = moves.withColumn("same_day", F.last("billed", ignorenulls=True).over(so_far)).where("is_return = 1")
    earlier = Window.partitionBy("customer", "item_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moves.groupBy(*day).agg(F.max("billed").alias("last")).select(
        *day, F.last("last", ignorenulls=True).over(earlier).alias("before"))
    origin = F.coalesce("same_day", "before")
    return returned.join(carried, day, "left").select(
        "line", F.col("parent").alias("credit_note"), "item_code", (-F.col("qty")).cast("decimal(18,3)").alias("returned_qty"),
        origin["parent"].alias("invoice"), origin["rate"].alias("billed_rate"),
        (F.col("rate") - origin["rate"]).cast("decimal(19,2)").alias("rate_difference"))


COVER_FROM, COVER_DAYS = "2025-03-04 00:00:00", 28


def stock_cover_days(bins: DataFrame, docs: DataFrame, lines: DataFrame, start: str = COVER_FROM, days: int = COVER_DAYS) -> DataFrame:
    """How many days the free stock of each warehouse and item lasts at the pace of the ``days`` from ``start``."""
    first = F.lit(start).cast("timestamp_ntz")
    free = bins.groupBy("warehouse", "item_code").agg(
        F.sum(F.coalesce("sk_in_shelf", F.lit(0)) - F.coalesce("sk_reserved", F.lit(0))).cast("decimal(28,3)").alias("free_qty"))
    notes = docs.where((F.col("doctype") == "Delivery Note") & (F.col("docstatus") == 1) & (F.col("creation") >= first)
                       & (F.col("creation") < first + F.expr(f"INTERVAL {days} DAYS"))).select(
        F.col("name").alias("parent"), F.col("set_warehouse").alias("warehouse"))
    delivered = (lines.select("parent", "item_code", "qty").join(notes, "parent").groupBy("warehouse", "item_code")
                 .agg(F.sum("qty").cast("decimal(28,3)").alias("delivered_qty")))
    zero = F.lit(0).cast("decimal(28,3)")
    both = free.join(delivered, ["warehouse", "item_code"], "full").select(
        "warehouse", "item_code", F.coalesce("free_qty", zero).alias("free_qty"), F.coalesce("delivered_qty", zero).alias("delivered_qty"))
    return both.withColumn("cover_days", F.when(F.col("delivered_qty") > 0, F.col("free_qty").cast("double") * days
                                                / F.col("delivered_qty").cast("double")))


def stale_inventory_publication(app_inventory: DataFrame, bins: DataFrame) -> DataFrame:
    """Published stock that is not what the bin holds now, or whose bin is gone."""
    now = bins.select(F.col("name").alias("erpId"), F.col("sk_in_shelf").alias("current_qty"), F.lit(True).alias("found"))
    return (app_inventory.join(now, "erpId", "left")
            .where(F.col("found").isNull() | ~F.col("availableQty").eqNullSafe(F.col("current_qty")))
            .select("variantId", "warehouse", "itemCode", "erpId", F.col("availableQty").alias("published_qty"), "current_qty",
                    F.col("found").isNotNull().alias("bin_found")))


# ---------------------------------------------------------------- entry points

def run_request_fulfilment_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return request_fulfilment_by_store(t.office_docs, t.picks, t.billing_docs, t.billing_lines)


def run_trace_returns_to_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trace_returns_to_invoices(t.billing_docs, t.billing_lines)


def run_stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock_cover_days(t.bins, t.billing_docs, t.billing_lines)


def run_stale_inventory_publication(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stale_inventory_publication(t.app_inventory, t.bins)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REQUEST_FULFILMENT_BY_STORE_SQL = """
WITH notes AS (SELECT name, name IN (SELECT delivery_challan FROM billing_docs WHERE doctype = 'Sales Invoice' AND docstatus = 1
                                       AND is_return = 0 AND delivery_challan IS NOT NULL) AS billed
               FROM billing_docs WHERE doctype = 'Delivery Note' AND docstatus = 1),
d AS (SELECT item_request, billed FROM billing_lines JOIN notes ON notes.name = parent WHERE item_request IS NOT NULL)
SELECT destination, count(*) AS requests,
       count(*) FILTER (name IN (SELECT item_request FROM picks WHERE picked > 0)) AS picked,
       count(*) FILTER (name IN (SELECT item_request FROM d)) AS delivered,
       count(*) FILTER (name IN (SELECT item_request FROM d WHERE billed)) AS billed
FROM office_docs WHERE doctype = 'Item Request' GROUP BY destination
"""

TRACE_RETURNS_TO_INVOICES_SQL = """
WITH l AS (SELECT l.name AS line, l.parent, l.item_code, l.qty, l.rate, d.customer, d.creation, d.is_return
           FROM billing_lines l JOIN billing_docs d ON d.name = l.parent WHERE d.doctype = 'Sales Invoice' AND d.docstatus = 1),
o AS (SELECT r.line, max(struct_pack(c := i.creation, l := i.line, p := i.parent, r := i.rate)) AS o
      FROM l r JOIN l i ON i.customer = r.customer AND i.item_code = r.item_code AND i.creation <= r.creation
      WHERE r.is_return = 1 AND i.is_return = 0 GROUP BY r.line)
SELECT l.line, l.parent AS credit_note, l.item_code, -l.qty AS returned_qty, o.o.p AS invoice, o.o.r AS billed_rate,
       l.rate - o.o.r AS rate_difference FROM l LEFT JOIN o ON o.line = l.line WHERE l.is_return = 1
"""

STOCK_COVER_DAYS_SQL = """
WITH f AS (SELECT warehouse, item_code, sum(coalesce(sk_in_shelf, 0) - coalesce(sk_reserved, 0)) AS q FROM bins GROUP BY ALL),
d AS (SELECT set_warehouse AS warehouse, item_code, sum(qty) AS q FROM billing_lines JOIN billing_docs b ON b.name = parent
      WHERE doctype = 'Delivery Note' AND docstatus = 1 AND creation >= TIMESTAMP '2025-03-04' AND creation < TIMESTAMP '2025-04-01'
      GROUP BY ALL)
SELECT warehouse, item_code, coalesce(f.q, 0) AS free_qty, coalesce(d.q, 0) AS delivered_qty,
       CASE WHEN d.q > 0 THEN CAST(coalesce(f.q, 0) AS DOUBLE) * 28 / CAST(d.q AS DOUBLE) END AS cover_days
FROM f FULL JOIN d USING (warehouse, item_code)
"""

STALE_INVENTORY_PUBLICATION_SQL = """
SELECT a.variantId, a.warehouse, a.itemCode, a.erpId, a.availableQty AS published_qty, b.sk_in_shelf AS current_qty,
       b.name IS NOT NULL AS bin_found
FROM app_inventory a LEFT JOIN bins b ON b.name = a.erpId WHERE b.name IS NULL OR a.availableQty IS DISTINCT FROM b.sk_in_shelf
"""
