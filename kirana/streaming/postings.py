"""Invoices and their posting receipts as two streams: invoices that got no receipt in time.

An outer join of the streams holds an invoice back until the watermark says that no receipt can come
in time any more. Rows may arrive in any order within ``late``; by default that is longer than any
table lasts, and everything unanswered is reported when the watch is closed. A shorter ``late`` reports
while the streams run, and drops rows that come later than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans.postings import SI, receipt_document
from kirana.schemas import INTAKE_TABLES, TABLES
from kirana.sources import write_once

COLUMNS = ["name", "customer", "is_return", "creation", "grand_total"]
WITHIN, LATE = "60 seconds", "36500 days"
END = "9999-12-31 00:00:00"     # a time after all others: moves the watermark past every invoice


def _instant(ntz: Column) -> Column:
    """A UTC wall-clock time as a point in time, whatever the session's time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz))


def _ends(spark: SparkSession, folder: str, name: str, closing: bool) -> DataFrame:
    """A stream that is empty until the watch is closed, then holds ``END``."""
    end = F.lit(END).cast("timestamp_ntz")
    write_once(spark.range(0).select(end.alias("end")), f"{folder}/{name}-open")
    if closing:
        write_once(spark.range(1).select(end.alias("end")), f"{folder}/{name}-closed")
    return spark.readStream.schema("end timestamp_ntz").parquet(f"{folder}/{name}-*")


def start_unanswered(spark: SparkSession, source: str, out: str, checkpoint: str, within: str = WITHIN, late: str = LATE, closing: bool = False,
                     docs_glob: str = "*", receipts_glob: str = "*", receipts_source: str | None = None, files_per_batch: int | None = None):
    """Append invoices without a receipt ``within`` their creation to the Parquet table ``out``, each once, also
    across restarts. With ``closing``, both streams have ended: what is unanswered then is reported, and the
    watch is over."""
    def stream(path: str, glob: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)

    folder = f"{checkpoint}-ends"
    docs = stream(source, docs_glob, TABLES["billing_docs"]).where(F.col("doctype") == SI).select(*COLUMNS, _instant(F.col("creation")).alias("at"))
    receipts = stream(receipts_source or source, receipts_glob, INTAKE_TABLES["posting_receipts"]).select(
        receipt_document("receipt").alias("document"), _instant(F.col("posted_at")).alias("posted")).where("document is not null")
    # The end of the invoices and that of the receipts answer each other. They need a name: rows that can't be joined never reach the watermark.
    docs = docs.unionByName(_ends(spark, folder, "docs", closing).select(F.lit("").alias("name"), _instant(F.col("end")).alias("at")), allowMissingColumns=True)
    receipts = receipts.unionByName(_ends(spark, folder, "receipts", closing).select(F.lit("").alias("document"), _instant(F.col("end")).alias("posted")))
    in_time = (F.col("name") == F.col("document")) & (F.col("posted") >= F.col("at")) & (F.col("posted") <= F.col("at") + F.expr(f"INTERVAL {within}"))
    unanswered = (docs.withWatermark("at", late).join(receipts.withWatermark("posted", late), in_time, "left_outer")
                  .where("posted is null").select(*COLUMNS))
    return (unanswered.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
