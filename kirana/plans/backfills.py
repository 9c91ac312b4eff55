"""Backfills on operational tables: issue subjects tagged with barcodes, store-level order
limits raised to a floor, and replenishment order lines reloaded from a file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions import leading_int
from kirana.operators import delete_matching, upsert


def product_barcodes(items: DataFrame) -> DataFrame:
    """The smallest barcode among each product's variant items."""
    return (items.where((F.col("has_variants") == 0) & F.col("barcode").isNotNull() & F.col("variant_of").isNotNull())
            .groupBy(F.col("variant_of").alias("product_id")).agg(F.min("barcode").alias("barcode")))


def tag_issue_subjects(issues: DataFrame, items: DataFrame, reporter: str, skip: DataFrame) -> DataFrame:
    """One reporter's issues, minus the skip list, whose subject gains a ``[barcode] ``
    prefix; subjects that already carry it are left alone, so a rerun changes nothing."""
    mine = issues.where(F.col("raised_by") == reporter).join(skip.select("name"), "name", "left_anti")
    j = mine.join(product_barcodes(items), "product_id")
    prefix = F.concat(F.lit("["), F.col("barcode"), F.lit("] "))
    tagged = j.where(~F.col("subject").startswith(prefix) | F.col("subject").isNull())
    return tagged.select("name", "product_id", "barcode", F.col("subject").alias("old_subject"),
                         F.concat(prefix, F.coalesce("subject", F.lit(""))).alias("subject"))


def raise_rule_limits(rules: DataFrame, product: str, floor: int) -> DataFrame:
    """One product's store-level limits below ``floor`` raised to it; limits are never
    lowered, and rules without a limit get none."""
    store_rules = rules.where((F.col("productLevel") == product) & F.col("locationLevel").startswith("STORE")
                              & F.col("maxLimit.value").isNotNull() & (F.col("maxLimit.value") < floor))
    return store_rules.select("productLevel", "locationLevel", F.col("maxLimit.value").alias("old_limit"),
                              F.col("maxLimit").withField("value", F.lit(floor).cast("bigint")).alias("maxLimit"))


AUTO_TYPE = "ARS"


def reload_order_lines(order_lines: DataFrame, listed: DataFrame, new_lines: DataFrame,
                       order_type: str = AUTO_TYPE) -> dict[str, DataFrame]:
    """Delete the ``order_type`` lines of the listed (store, order_id) orders and load the
    file's lines as that type, upserted on (store, order_id, product_id, type). Lines
    of other types stay. Of file rows with the same key the last one counts. File rows
    without a readable quantity or with a null key are rejects, each on its own."""
    kept = delete_matching(order_lines, listed, ["store", "order_id"], F.col("stockOrderType") == order_type)
    parsed = new_lines.select("store", "order_id", "product_id",
                              leading_int("quantity").alias("requestedQuantity"),
                              F.lit(order_type).alias("stockOrderType"))
    ok = parsed.where(F.col("requestedQuantity").isNotNull() & F.col("store").isNotNull()
                      & F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    rejects = parsed.where(F.col("requestedQuantity").isNull() | F.col("store").isNull()
                           | F.col("order_id").isNull() | F.col("product_id").isNull())
    ok = ok.withColumn("_row", F.monotonically_increasing_id()).groupBy("store", "order_id", "product_id").agg(
        F.max_by("requestedQuantity", "_row").alias("requestedQuantity")).withColumn("stockOrderType", F.lit(order_type))
    table = upsert(kept, ok, ["store", "order_id", "product_id", "stockOrderType"])
    return {"order_lines": table, "rejects": rejects}
