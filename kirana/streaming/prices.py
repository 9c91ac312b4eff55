"""Continuous price audit: billing lines are read as a stream and checked against the
price lists as they arrive; headers and prices are static tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans.billing import SI, price_status
from kirana.plans.prices import attach_list_prices, prices_by_item
from kirana.schemas import TABLES
from kirana.session import cut_lineage
from kirana.sources.tables import write_once

AUDIT_STREAM_COLUMNS = ["line", "parent", "customer", "item_code", "rate", "retail_rate", "list_rate",
                        "list_retail_rate", "status"]


def flag_lines(lines: DataFrame, docs: DataFrame, by_item: DataFrame) -> DataFrame:
    """Lines of sales invoices (returns included, any status) whose prices differ from the
    list or have no list price. ``by_item`` holds the prices as ``prices_by_item`` gives them.
    The lines of an item with a large share of ``lines`` are spread over tasks."""
    heads = docs.where(F.col("doctype") == SI).select(F.col("name").alias("parent"), "customer")
    priced = attach_list_prices(lines.join(heads, "parent"), by_item, lines)
    status = price_status(F.col("rate"), F.col("retail_rate"), F.col("list_rate"), F.col("list_retail_rate"))
    return (priced.withColumn("status", status).where(F.col("status").isNotNull())
            .withColumnRenamed("name", "line").select(*AUDIT_STREAM_COLUMNS))


def start_price_audit(spark: SparkSession, lines_path: str, docs: DataFrame, prices: DataFrame, out: str,
                      checkpoint: str, files_per_batch: int | None = None, glob: str | None = None):
    """Append flagged lines to the Parquet table ``out``. Each micro-batch writes a folder of its own
    once, so each line appears once across restarts."""
    reader = spark.readStream.schema(TABLES["billing_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    by_item = cut_lineage(prices_by_item(prices))        # once, not in every micro-batch

    def step(batch: DataFrame, batch_id: int) -> None:
        write_once(flag_lines(batch, docs, by_item), f"{out}/batch_id={batch_id}")

    return (reader.parquet(lines_path).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
