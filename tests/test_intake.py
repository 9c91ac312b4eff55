"""Incoming files and documents: numbers as people write them, exact CSV, corrections applied once.
All values are made up for the tests."""

from decimal import Decimal

from kirana.functions import leading_number, leading_price, receipt_fields
from kirana.plans import follow_up
from tests.builders import D, table, ts


def test_numbers_at_the_start_of_a_text(spark):
    texts = ["12.7", " 45 Rs", ".5", "1.005", "-2e1x", "x1", "", None, "9" * 19, "+3", "1e400", "7."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(leading_number("t", "bigint"), leading_price("t")).collect()
    assert [r[0] for r in rows] == [12, 45, None, 1, -2, None, None, None, None, 3, 1, 7]
    assert [r[1] for r in rows] == [Decimal(x) if x else None for x in
                                    ("12.70", "45", "0.50", "1.01", "-20", None, None, None, None, "3", None, "7")]


def test_receipts_with_unreadable_totals_say_nothing(spark):
    texts = ["D1 | S | Grand Total: 2.50", "D1 | S", "D1 | S | Grand Total: 2.505", "D1 | S | Total: 3\n", None, " | S | -1 | more"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(receipt_fields("t").alias("r")).collect()
    assert [r.r and tuple(r.r) for r in rows] == [("D1", D("2.50")), None, None, None, None, ("", D(-1))]


def test_a_return_finds_the_last_invoice_before_it(spark):
    heads = [("i1", 0, "2025-03-01 10:00:00"), ("i2", 0, "2025-03-02 10:00:00"), ("r1", 1, "2025-03-02 10:00:00"),
             ("r0", 1, "2025-03-01 09:00:00"), ("r2", 1, "2025-03-09 09:00:00"), ("i3", 0, "2025-03-09 09:00:01")]
    docs = table(spark, "billing_docs", [{"name": n, "doctype": "Sales Invoice", "docstatus": 1, "is_return": r, "customer": "S", "creation": ts(t)}
                                         for n, r, t in heads])
    lines = table(spark, "billing_lines", [{"name": f"l-{n}", "parent": n, "item_code": "x", "qty": D(-1), "rate": D(1)} for n, _, _ in heads])
    found = {r.credit_note: r.invoice for r in follow_up.trace_returns_to_invoices(docs, lines).collect()}
    assert found == {"r0": None, "r1": "i2", "r2": "i2"}
