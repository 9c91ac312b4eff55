"""Invoices delivered for posting and the receipts that answer them: daily summaries of success and
reply times, which can be added up for any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions import local_date
from kirana.session import new_run_dir
from kirana.sources import Tables, write_table

SI = "Sales Invoice"
SKETCH_SIZE = 1600      # keeps the rank error of a quantile below 0.3%, whatever is merged


def receipt_document(receipt: str | Column) -> Column:
    """The document that a receipt names: what stands before the first `` | ``, or all of it."""
    return F.substring_index(receipt, " | ", 1)


def reply_times(docs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each invoice with the seconds until its first receipt; null if none came."""
    invoices = docs.where(F.col("doctype") == SI).select("name", "customer", "creation")
    named = receipts.select(receipt_document("receipt").alias("document"), "posted_at")
    waited = F.timestamp_diff("MICROSECOND", F.col("creation"), F.col("posted_at"))
    replies = invoices.select("name", "creation").join(named, (F.col("name") == F.col("document")) & (F.col("posted_at") >= F.col("creation")))
    return invoices.join(replies.groupBy("name").agg((F.min(waited) / F.lit(1e6)).alias("seconds")), "name", "left")


def daily_summary(times: DataFrame) -> DataFrame:
    """Per local day of delivery: deliveries, replies and a quantile sketch of the reply times."""
    return times.groupBy(local_date("creation").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("seconds").alias("replies"), F.kll_sketch_agg_double("seconds", SKETCH_SIZE).alias("times"))


def period_report(days: DataFrame, period: Column, name: str) -> DataFrame:
    """Daily summaries added up by ``period``, an expression of ``day``."""
    merged = days.groupBy(period.alias(name)).agg(F.sum("deliveries").alias("deliveries"), F.sum("replies").alias("replies"),
                                                  F.kll_merge_agg_double(F.when(F.col("replies") > 0, F.col("times"))).alias("times"))

    def quantile(q: float) -> Column:
        return F.when(F.col("replies") > 0, F.kll_sketch_get_quantile_double("times", F.lit(q)))
    return merged.select(name, "deliveries", "replies", (F.col("deliveries") - F.col("replies")).alias("failed"),
                         quantile(0.5).alias("p50_seconds"), quantile(0.95).alias("p95_seconds"))


def delivery_latency_report(docs: DataFrame, receipts: DataFrame, out: str) -> DataFrame:
    """Write a summary per day and every failed delivery as a row of its own; returns the report by month."""
    times = write_table(reply_times(docs, receipts), f"{out}/times")
    write_table(times.where("seconds is null").drop("seconds"), f"{out}/failed")
    return period_report(write_table(daily_summary(times), f"{out}/days"), F.date_format("day", "yyyy-MM"), "month")


def run_delivery_latency_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_latency_report(t.billing_docs, t.posting_receipts, new_run_dir(spark, "delivery_latency"))
