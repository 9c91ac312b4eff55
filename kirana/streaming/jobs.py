"""Entry points that run each streaming job over a table folder until the available
input is consumed, then read its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans.prices import PRICE_PAIRS_SQL
from kirana.session import new_run_dir
from kirana.sources import Tables
from kirana.streaming import picks as P
from kirana.streaming.postings import COLUMNS, start_unanswered
from kirana.streaming.prices import AUDIT_STREAM_COLUMNS, start_price_audit


def _table_path(root: str, name: str) -> str:
    """Where a stream finds the table ``<root>/<name>.parquet``, be it one file or a folder of files. It is
    a pattern, as a stream takes the path of a single file for a folder."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def run_picks_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "picks_stream_dedup")
    P.start_picks_dedup(spark, _table_path(root, "picks"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(Tables(spark, root).picks.schema).parquet(f"{run}/out").select(*P.DEDUP_COLUMNS)


def run_picks_hourly_throughput_stream(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "picks_hourly_throughput")
    P.start_hourly_throughput(spark, _table_path(root, "picks"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return P.read_hourly_throughput(spark, f"{run}/out")


def run_container_state_stream(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "container_state")
    items = Tables(spark, root).erp_items
    P.start_container_state(spark, _table_path(root, "picks"), items, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return P.read_container_state(spark, f"{run}/out")


def run_streaming_price_audit(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_price_audit")
    t = Tables(spark, root)
    start_price_audit(spark, _table_path(root, "billing_lines"), t.billing_docs, t.item_prices, f"{run}/out",
                      f"{run}/checkpoint").awaitTermination()
    out = spark.read.parquet(f"{run}/out")
    return out.select(*[F.col(c) for c in AUDIT_STREAM_COLUMNS])


def run_unanswered_postings(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "unanswered_postings")
    for closing in (False, True):
        start_unanswered(spark, _table_path(root, "billing_docs"), f"{run}/out", f"{run}/checkpoint", closing=closing,
                         receipts_source=_table_path(root, "posting_receipts")).awaitTermination()
    return spark.read.schema(Tables(spark, root).billing_docs.select(*COLUMNS).schema).parquet(f"{run}/out").distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB)

UNANSWERED_POSTINGS_SQL = """
SELECT DISTINCT name, customer, is_return, creation, grand_total FROM billing_docs d WHERE doctype = 'Sales Invoice' AND NOT EXISTS (
  SELECT 1 FROM posting_receipts WHERE string_split(receipt, ' | ')[1] = d.name AND posted_at BETWEEN creation AND creation + INTERVAL 60 SECOND)
"""

PICKS_STREAM_DEDUP_SQL = """
SELECT DISTINCT ON (pick_id) pick_id, seq, container, item, picked, picked_at, received_at FROM picks ORDER BY pick_id
"""

PICKS_HOURLY_THROUGHPUT_STREAM_SQL = """
WITH s AS (SELECT DISTINCT ON (pick_id) * FROM picks WHERE received_at <= picked_at + INTERVAL 2 HOUR ORDER BY pick_id)
SELECT source_warehouse, date_trunc('hour', picked_at) AS window_start, count(*) AS picks,
       CAST(sum(picked) AS DECIMAL(28,3)) AS picked
FROM s GROUP BY ALL
"""


def _streaming_audit_sql() -> str:
    return PRICE_PAIRS_SQL + """
SELECT p.name AS line, p.parent, p.customer, p.item_code, p.rate, p.retail_rate, p.list_rate, p.list_retail_rate,
       CASE WHEN p.list_rate IS NULL OR p.list_retail_rate IS NULL THEN 'no_price' ELSE 'wrong' END AS status
FROM priced p JOIN billing_docs d ON d.name = p.parent AND d.doctype = 'Sales Invoice'
WHERE p.list_rate IS NULL OR p.list_retail_rate IS NULL OR p.rate <> p.list_rate OR p.retail_rate IS NULL
   OR p.retail_rate <> p.list_retail_rate
"""


STREAMING_PRICE_AUDIT_SQL = _streaming_audit_sql()
