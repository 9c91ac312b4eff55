"""Lines in buckets of their document join documents without being shuffled."""

import uuid

from pyspark.sql import functions as F

from kirana.plans import billing
from kirana.schemas import TABLES
from kirana.sources import Tables
from kirana.sources.bucketed import open_bucketed, write_bucketed
from tests.compare import diff_rows


def exchanges_below_join(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(parent" in line]


def test_audit_joins_bucketed_lines_in_place(spark, sf001, workdir):
    t, name = Tables(spark, sf001), f"lines_{uuid.uuid4().hex}"
    lines = write_bucketed(t.billing_lines, name, f"{workdir}/lines", "parent", 8)
    again = open_bucketed(spark, f"{name}_again", f"{workdir}/lines", TABLES["billing_lines"], "parent", 8)
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")           # as for tables too large to broadcast
    try:
        def join(table):
            heads = billing.invoice_candidates(t.billing_docs).withColumnRenamed("name", "parent")
            return table.join(heads, "parent")._jdf.queryExecution().executedPlan().toString()

        assert len(exchanges_below_join(join(t.billing_lines))) == 2
        for table in (lines, again):
            assert len(exchanges_below_join(join(table))) == 1
            sums = table.groupBy("parent").agg(F.sum("amount"))._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in sums
            got = billing.audit_invoice_prices(t.billing_docs, table, t.item_prices).collect()
            want = billing.audit_invoice_prices(t.billing_docs, t.billing_lines, t.item_prices).collect()
            assert got and not diff_rows([tuple(r) for r in got], [tuple(r) for r in want])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
        for table in (name, f"{name}_again"):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
