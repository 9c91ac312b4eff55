"""Billing reconciliation: price audits, correcting document pairs, repricing of delivery
notes, retail tax totals, tax-collected-at-source reversals and header checks.

Documents are ``billing_docs`` (delivery notes, sales invoices, and credit notes, which
are sales invoices with ``is_return = 1``); their lines are ``billing_lines``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions import hours_between, local_month, local_window, money, net_of_tax, net_of_tax_exact
from kirana.operators import running_totals
from kirana.plans.prices import PRICE_PAIRS_SQL, attach_list_prices, prices_by_item
from kirana.session import cut_lineage, new_run_dir, stored_selection
from kirana.sources import Tables, missing_rows, stored_rows, write_table
from kirana.sources.keyed import KeyedTable


DN, SI = "Delivery Note", "Sales Invoice"


@dataclass(frozen=True)
class Window:
    """A half-open local-time window ``[start, end)`` on document creation."""
    start: str
    end: str
    tz: str = "Asia/Kolkata"

    def test(self, col: str = "creation") -> Column:
        return local_window(col, self.start, self.end, self.tz)


AUDIT_WINDOW = Window("2024-01-01 00:00:00", "2024-04-01 00:00:00")
REPRICE_WINDOW = Window("2024-01-01 00:00:00", "2024-03-25 00:00:00")
COUNT_WINDOW = Window("2024-01-10 00:00:00", "2024-01-12 00:00:00")
FY24 = Window("2023-04-01 00:00:00", "2024-04-01 00:00:00")

AUDIT_COLUMNS = ["line", "parent", "customer", "item_code", "qty", "rate", "retail_rate", "list_rate",
                 "list_retail_rate", "status"]
CORRECTION_COLUMNS = ["original", "kind", "source_line", "doc_name", "item_code", "qty", "rate",
                      "retail_rate", "amount"]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _zero(c: str, dtype: str) -> Column:
    """Column ``c`` with null read as 0, cast to ``dtype``."""
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


# ---------------------------------------------------------------- audits

def price_status(rate: Column, retail: Column, list_rate: Column, list_retail: Column) -> Column:
    """'no_price' when a list price is missing, 'wrong' when a billed price differs from
    its list price (a missing billed retail price differs), else null."""
    wrong = (rate != list_rate) | retail.isNull() | (retail != list_retail)
    return (F.when(list_rate.isNull() | list_retail.isNull(), F.lit("no_price"))
            .when(wrong, F.lit("wrong")))


def audit_lines(candidates: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Audit every line of the candidate documents (``name``, ``customer``) against the
    price lists; correct lines are dropped."""
    heads = candidates.select(F.col("name").alias("parent"), "customer")
    cand_lines = lines.select("name", "parent", "item_code", "qty", "rate", "retail_rate").join(heads, "parent")
    priced = attach_list_prices(cand_lines, prices_by_item(prices), lines)
    status = price_status(F.col("rate"), F.col("retail_rate"), F.col("list_rate"), F.col("list_retail_rate"))
    return (priced.withColumn("status", status).where(F.col("status").isNotNull())
            .withColumnRenamed("name", "line").select(*AUDIT_COLUMNS))


def invoice_candidates(docs: DataFrame, window: Window = AUDIT_WINDOW) -> DataFrame:
    """Sales invoices (not returns) whose delivery note was created in the window, plus
    direct-delivery invoices created in the window. Each invoice once; status untested."""
    notes = (docs.where((F.col("doctype") == DN) & window.test())
             .select(F.col("name").alias("delivery_challan"), F.lit(True).alias("_note_in_window")))
    inv = docs.where((F.col("doctype") == SI) & (F.col("is_return") == 0))
    direct = window.test() & ~_blank(F.col("dsd_reference"))
    return (inv.join(notes, "delivery_challan", "left")
            .where(F.col("_note_in_window").isNotNull() | direct)
            .select("name", "customer"))


def credit_note_candidates(docs: DataFrame, window: Window = AUDIT_WINDOW) -> DataFrame:
    """Credit notes created in the window, whatever their delivery note or status."""
    return (docs.where((F.col("doctype") == SI) & (F.col("is_return") == 1) & window.test())
            .select("name", "customer"))


def audit_invoice_prices(docs: DataFrame, lines: DataFrame, prices: DataFrame,
                         window: Window = AUDIT_WINDOW) -> DataFrame:
    return audit_lines(invoice_candidates(docs, window), lines, prices)


def audit_credit_note_prices(docs: DataFrame, lines: DataFrame, prices: DataFrame,
                             window: Window = AUDIT_WINDOW) -> DataFrame:
    return audit_lines(credit_note_candidates(docs, window), lines, prices)


# ---------------------------------------------------------------- correction pairs

def correction_doc_name(kind: str, original: Column) -> Column:
    """Name of the new document of ``kind`` correcting ``original``: stable across reruns."""
    prefix = {"credit_note": "CN-FIX-", "invoice": "SI-FIX-"}[kind]
    return F.concat(F.lit(prefix), original)


def _pair_lines(wrong: DataFrame, credit_at_list: bool) -> DataFrame:
    """Two new lines per wrong line. For an invoice the credit note reverses at billed
    prices and the new invoice bills at list prices; for a credit note the sides swap."""
    billed = (F.col("rate"), F.col("retail_rate"))
    listed = (F.col("list_rate"), F.col("list_retail_rate"))
    cn_prices, inv_prices = (listed, billed) if credit_at_list else (billed, listed)
    cn_qty = F.col("qty") if credit_at_list else -F.col("qty")
    inv_qty = -F.col("qty") if credit_at_list else F.col("qty")

    def side(kind, qty, rates):
        return F.struct(F.lit(kind).alias("kind"), qty.cast("decimal(18,3)").alias("qty"),
                        rates[0].alias("rate"), rates[1].alias("retail_rate"))

    two = wrong.where(F.col("status") == "wrong").select(
        F.col("parent").alias("original"), F.col("line").alias("source_line"), "customer", "item_code",
        F.explode(F.array(side("credit_note", cn_qty, cn_prices), side("invoice", inv_qty, inv_prices))).alias("n"))
    out = two.select("original", "customer", "source_line", "item_code", "n.*")
    doc_name = (F.when(F.col("kind") == "credit_note", correction_doc_name("credit_note", F.col("original")))
                .otherwise(correction_doc_name("invoice", F.col("original"))))
    return (out.withColumn("doc_name", doc_name)
            .withColumn("amount", money(F.col("qty") * F.col("rate"))))


def correct_invoices(audit: DataFrame) -> DataFrame:
    """Correcting lines for wrongly priced invoices (from ``audit_invoice_prices``)."""
    return _pair_lines(audit, credit_at_list=False).select(*CORRECTION_COLUMNS)


def correct_credit_notes(audit: DataFrame) -> DataFrame:
    """Correcting lines for wrongly priced credit notes (from ``audit_credit_note_prices``)."""
    return _pair_lines(audit, credit_at_list=True).select(*CORRECTION_COLUMNS)


def corrections_with_kind(inv_audit: DataFrame, cn_audit: DataFrame) -> DataFrame:
    """Both correction sets with ``source_kind`` and the original's customer."""
    inv = _pair_lines(inv_audit, credit_at_list=False).withColumn("source_kind", F.lit("invoice"))
    cn = _pair_lines(cn_audit, credit_at_list=True).withColumn("source_kind", F.lit("credit_note"))
    return inv.unionByName(cn)


def per_original(corrections: DataFrame) -> DataFrame:
    """One row per corrected original: wrong lines, both new documents' names and totals
    and the excess billed (``-credit_total - invoice_total``)."""
    is_cn = F.col("kind") == "credit_note"
    agg = corrections.groupBy("source_kind", "original", "customer").agg(
        F.count_if(is_cn).alias("lines"),
        F.coalesce(F.sum(F.when(is_cn, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("credit_total"),
        F.coalesce(F.sum(F.when(~is_cn, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("invoice_total"))
    return (agg.withColumn("credit_note_name", correction_doc_name("credit_note", F.col("original")))
            .withColumn("invoice_name", correction_doc_name("invoice", F.col("original")))
            .withColumn("excess_billed", (-F.col("credit_total") - F.col("invoice_total")).cast("decimal(28,2)"))
            .select("original", "source_kind", "customer", "lines", "credit_note_name", "invoice_name",
                    "credit_total", "invoice_total", "excess_billed"))


def correction_summary(originals: DataFrame) -> DataFrame:
    """Control totals per source kind; a kind without corrections gives a row of zeros."""
    spark = originals.sparkSession
    kinds = spark.createDataFrame([("invoice",), ("credit_note",)], "source_kind string")
    agg = originals.groupBy("source_kind").agg(
        F.count(F.lit(1)).alias("wrong_documents"), F.sum("lines").alias("wrong_lines"),
        F.sum("credit_total").alias("credit_total"), F.sum("invoice_total").alias("invoice_total"))
    out = kinds.join(agg, "source_kind", "left").select(
        "source_kind", _zero("wrong_documents", "bigint"), _zero("wrong_lines", "bigint"),
        _zero("credit_total", "decimal(28,2)"), _zero("invoice_total", "decimal(28,2)"))
    return out.withColumn("excess_billed", (-F.col("credit_total") - F.col("invoice_total")).cast("decimal(28,2)"))


def excess_by_customer(originals: DataFrame) -> DataFrame:
    return originals.groupBy("customer").agg(
        F.count(F.lit(1)).alias("wrong_documents"), F.sum("lines").cast("bigint").alias("wrong_lines"),
        F.sum("excess_billed").cast("decimal(28,2)").alias("excess_billed"))


def correction_progress(originals: DataFrame) -> DataFrame:
    """Position, count and running excess and lines of each original within its kind,
    in ascending original order (ranges of the order are ranked in parallel)."""
    out = running_totals(originals, by=["source_kind"], order=["original"],
                         sums={"excess_billed": "cumulative_excess", "lines": "cumulative_lines"},
                         position="position", count="n")
    return out.select("source_kind", "original", "position", "n",
                      F.col("excess_billed").cast("decimal(28,2)").alias("excess_billed"),
                      F.col("cumulative_excess").cast("decimal(28,2)").alias("cumulative_excess"),
                      F.col("cumulative_lines").cast("bigint").alias("cumulative_lines"))


# ---------------------------------------------------------------- delivery-note repricing

def reprice_selection(docs: DataFrame, window: Window = REPRICE_WINDOW) -> DataFrame:
    """Delivery notes in the window whose reconciliation is not complete; a note with no
    tracker row (null flag) is left alone. The notes are stored, so that the line table need not
    be shuffled to find the lines of a few."""
    return stored_selection(docs.where((F.col("doctype") == DN) & window.test() & (F.col("recon_completed") == 0))
                            .select("name", "customer"), "reprice_selection")


def reprice_lines(notes: DataFrame, lines: DataFrame, prices: DataFrame, items: DataFrame) -> DataFrame:
    """Rebuilt lines of the selected notes at list prices (old price kept where the list
    has none) with GST from the item master; ``moved`` marks lines whose price changes."""
    heads = notes.select(F.col("name").alias("parent"), "customer")
    ln = lines.join(heads, "parent")
    priced = attach_list_prices(ln, prices_by_item(prices), lines)
    gst = items.select("item_code", F.col("gst_percentage").alias("_item_gst"))
    out = (priced.join(gst, "item_code", "left")
           .withColumn("new_rate", F.coalesce("list_rate", "rate"))
           .withColumn("new_retail_rate", F.coalesce("list_retail_rate", "retail_rate")))
    moved = ~F.col("rate").eqNullSafe(F.col("new_rate")) | ~F.col("retail_rate").eqNullSafe(F.col("new_retail_rate"))
    return out.withColumn("moved", moved)


def moved_lines(rebuilt: DataFrame) -> DataFrame:
    """The rebuilt lines whose prices change, with both prices."""
    return rebuilt.where("moved").select(
        F.col("parent").alias("note"), F.col("name").alias("line"), "item_code", "qty",
        F.col("rate").alias("old_rate"), "new_rate", F.col("retail_rate").alias("old_retail_rate"),
        "new_retail_rate", F.col("_item_gst").alias("gst_percentage"))


def rebuilt_line_table(lines: DataFrame, notes: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The next version of the line table: the lines of ``notes`` as in ``rebuilt``, with GST from
    the item master and amounts recomputed, with and without tax; all other lines unchanged."""
    new = rebuilt.select(
        "name", "parent", "parenttype", "idx", "item_code", "qty", F.col("new_rate").alias("rate"),
        F.col("new_retail_rate").alias("retail_rate"), F.col("_item_gst").alias("gst_percentage"),
        money(F.col("qty") * F.col("new_rate")).alias("amount"), "container", "item_request")
    net = F.coalesce(net_of_tax("amount", "gst_percentage", 2), F.col("amount")).cast(lines.schema["net_amount"].dataType)
    kept = lines.join(notes.select(F.col("name").alias("parent")), "parent", "left_anti").select(*lines.columns)
    return kept.unionByName(new.withColumn("net_amount", net))


def reprice_totals(docs: DataFrame, lines: DataFrame, prices: DataFrame, items: DataFrame,
                   window: Window = REPRICE_WINDOW) -> DataFrame:
    """Totals before and after repricing per selected note, notes without lines included."""
    notes = reprice_selection(docs, window)
    rebuilt = reprice_lines(notes, lines, prices, items)
    per = rebuilt.groupBy(F.col("parent").alias("note")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("moved").alias("changed_lines"),
        F.sum("amount").alias("before"), F.sum(money(F.col("qty") * F.col("new_rate"))).alias("after"))
    out = notes.select(F.col("name").alias("note"), "customer").join(per, "note", "left").select(
        "note", "customer", _zero("lines", "bigint"), _zero("changed_lines", "bigint"),
        _zero("before", "decimal(28,2)"), _zero("after", "decimal(28,2)"))
    return out.withColumn("delta", (F.col("before") - F.col("after")).cast("decimal(28,2)"))


# ---------------------------------------------------------------- retail totals

RETAIL_SUMS = "name string, lines bigint, bad bigint, net decimal(38,2), tax decimal(38,2), gross decimal(38,2)"


def retail_sums(lines: DataFrame) -> DataFrame:
    """Per document: its lines, those without shelf price or GST, and the retail values of the others. All are
    sums, so that what a changed line counted before can be taken off again."""
    known = F.col("retail_rate").isNotNull() & F.col("gst_percentage").isNotNull()
    per_line = lines.select(
        F.col("parent").alias("name"), F.when(known, 0).otherwise(1).alias("bad"),
        F.round(net_of_tax_exact("retail_rate", "gst_percentage") * F.col("qty"), 2).alias("net"),
        (F.col("amount") - F.col("net_amount")).alias("tax"), F.round(F.col("retail_rate") * F.col("qty"), 2).alias("gross"))
    return per_line.groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bad").alias("bad"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("net", "tax", "gross")])


def retail_totals(docs: DataFrame, sums: DataFrame) -> DataFrame:
    """Tax-exclusive retail values of submitted invoices from the ``retail_sums`` of their lines. One incomplete
    line (no shelf price or no GST) fails the whole invoice: a sum would silently skip it."""
    inv = docs.where((F.col("doctype") == SI) & (F.col("docstatus") == 1) & (F.col("is_return") == 0)) \
        .select("name", "net_total")
    j = inv.join(sums, "name", "left")
    failed = F.coalesce(F.col("bad") > 0, F.lit(False))
    dec = "decimal(28,2)"

    def val(c: Column) -> Column:
        return F.when(~failed, F.coalesce(c, F.lit(0)).cast(dec))

    net = val(F.col("net"))
    return j.select(
        "name", F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        net.alias("retail_net_total"), val(F.col("tax")).alias("retail_total_taxes_and_charges"),
        val(F.col("gross")).alias("retail_grand_total"),
        F.when(~failed, (F.col("net_total") - net).cast(dec)).alias("retail_discount_amount"))


def recompute_retail_totals(docs: DataFrame, lines: DataFrame) -> DataFrame:
    return retail_totals(docs, retail_sums(lines))


class RetailTotals:
    """Retail sums kept up to date under ``path`` from changed lines alone."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, spark.createDataFrame([], RETAIL_SUMS).schema, ["name"])

    def start(self, lines: DataFrame) -> None:
        self.table.create(retail_sums(lines))

    def update(self, before: DataFrame, after: DataFrame, change: str) -> None:
        """Take off what changed lines counted ``before`` and add what they count ``after`` (for a new line there
        is no row before, for a deleted one none after). A ``change`` that was taken in already does nothing."""
        if change in self.table.changes():
            return
        columns = self.table.schema.fieldNames()
        minus = [(-F.col(c)).alias(c) for c in columns[1:]]
        delta = cut_lineage(retail_sums(after).union(retail_sums(before).select("name", *minus)))
        self.table.change(delta, lambda held: held.union(delta).groupBy("name").agg(
            *[F.sum(c).cast(self.table.schema[c].dataType).alias(c) for c in columns[1:]]).where("lines > 0"), change)

    def totals(self, docs: DataFrame) -> DataFrame:
        return retail_totals(docs, self.table.read())


# ---------------------------------------------------------------- TCS reversal

TCS_BASE_TOTAL = "-30.00"  # the placeholder line: qty -1 at 30.00


def tcs_reversal_notes(docs: DataFrame, stores: DataFrame, fy: Window = FY24, label: str = "FY24") -> DataFrame:
    """One reversal credit note per store whose tax collected at source over the fiscal
    year is positive; the grand total is rounded half to even."""
    inv = docs.where((F.col("doctype") == SI) & (F.col("is_return") == 0) & (F.col("docstatus") == 1) & fy.test())
    per = inv.groupBy("customer").agg(F.sum("tcs_amount").alias("_tcs")).where(F.col("_tcs") > 0)
    abbr = stores.select(F.col("store_id").alias("customer"), "abbreviation")
    tcs = (-F.col("_tcs")).cast("decimal(28,2)")
    gt = (F.lit(TCS_BASE_TOTAL).cast("decimal(18,2)") + tcs).cast("decimal(28,2)")
    return per.join(abbr, "customer", "left").select(
        "customer", "abbreviation", F.concat(F.lit(f"TCS reversal {label} "), F.col("abbreviation")).alias("reference"),
        tcs.alias("tcs"), gt.alias("grand_total_new"), F.bround(gt, 0).cast("bigint").alias("rounded_grand_total"))


def tcs_draft_documents(notes: DataFrame) -> DataFrame:
    """Draft credit notes (docstatus 0) with the single placeholder line as an array."""
    line = F.struct(F.lit("TCS adjustment").alias("item_code"), F.lit(-1).cast("decimal(18,3)").alias("qty"),
                    F.lit("30.00").cast("decimal(18,2)").alias("rate"))
    return notes.select(
        F.concat(F.lit("CN-TCS-"), F.col("customer")).alias("name"), "customer", F.lit(SI).alias("doctype"),
        F.lit(1).alias("is_return"), F.lit(0).alias("docstatus"), "reference", "tcs", "grand_total_new",
        "rounded_grand_total", F.array(line).alias("items"))


# ---------------------------------------------------------------- header and flow checks

def header_total_mismatch(docs: DataFrame, lines: DataFrame) -> DataFrame:
    sums = lines.groupBy(F.col("parent").alias("name")).agg(
        F.sum("amount").alias("lines_amount"), F.sum("net_amount").alias("lines_net_amount"))
    j = docs.select("name", "doctype", "grand_total", "net_total").join(sums, "name", "left")
    la = F.coalesce("lines_amount", F.lit(0)).cast("decimal(28,2)")
    ln = F.coalesce("lines_net_amount", F.lit(0)).cast("decimal(28,2)")
    return (j.select("name", "doctype", "grand_total", la.alias("lines_amount"), "net_total",
                     ln.alias("lines_net_amount"))
            .where((F.col("grand_total") != F.col("lines_amount")) | (F.col("net_total") != F.col("lines_net_amount"))))


def unbilled_delivery_notes(docs: DataFrame) -> DataFrame:
    billed = docs.where((F.col("doctype") == SI) & (F.col("docstatus") == 1)) \
        .select(F.col("delivery_challan").alias("name")).where(F.col("name").isNotNull())
    return (docs.where((F.col("doctype") == DN) & (F.col("docstatus") == 1))
            .join(billed, "name", "left_anti").select("name", "customer", "creation", "grand_total"))


def delivery_invoice_qty_mismatch(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Item quantities that differ between an invoice and the delivery note it bills.
    Quantities are summed per (document, item) first; both sides are then stacked and
    summed per pair and item, so items absent on one side count as 0."""
    notes = docs.where(F.col("doctype") == DN).select(F.col("name").alias("note"))
    pairs = (docs.where((F.col("doctype") == SI) & (F.col("is_return") == 0) & (F.col("docstatus") == 1))
             .select(F.col("name").alias("invoice"), F.col("delivery_challan").alias("note"))
             .join(notes, "note"))
    per_doc = lines.groupBy("parent", "item_code").agg(F.sum("qty").alias("q"))
    inv_side = pairs.join(per_doc.withColumnRenamed("parent", "invoice"), "invoice") \
        .select("invoice", "note", "item_code", F.lit(None).cast("decimal(28,3)").alias("dn"), F.col("q").alias("si"))
    dn_side = pairs.join(per_doc.withColumnRenamed("parent", "note"), "note") \
        .select("invoice", "note", "item_code", F.col("q").alias("dn"), F.lit(None).cast("decimal(28,3)").alias("si"))
    both = inv_side.unionByName(dn_side).groupBy("invoice", "note", "item_code").agg(
        F.coalesce(F.sum("dn"), F.lit(0)).cast("decimal(28,3)").alias("dn_qty"),
        F.coalesce(F.sum("si"), F.lit(0)).cast("decimal(28,3)").alias("si_qty"))
    return both.where(F.col("dn_qty") != F.col("si_qty"))


def delivery_to_invoice_lag(docs: DataFrame) -> DataFrame:
    """Per local month of submitted delivery notes: notes, invoiced notes and the lower
    median of hours to the first invoice. The median is the exact lower median, taken by
    ranking lags inside ranges of (month, lag) rather than buffering a month in one task."""
    notes = docs.where((F.col("doctype") == DN) & (F.col("docstatus") == 1)).select("name", "creation")
    first_inv = (docs.where((F.col("doctype") == SI) & (F.col("docstatus") == 1) & (F.col("is_return") == 0))
                 .groupBy(F.col("delivery_challan").alias("name")).agg(F.min("creation").alias("inv_at")))
    j = notes.join(first_inv, "name", "left").withColumn("month", local_month("creation"))
    j = j.withColumn("lag", hours_between("creation", "inv_at"))
    counts = j.groupBy("month").agg(F.count(F.lit(1)).alias("notes"), F.count("inv_at").alias("invoiced"))
    ranked = running_totals(j.where(F.col("inv_at").isNotNull()).select("month", "name", "lag"),
                            by=["month"], order=["lag", "name"], sums={}, position="pos", count="k")
    med = ranked.where(F.col("pos") == F.ceil(F.col("k") / F.lit(2))).select(
        "month", F.col("lag").alias("median_lag_hours"))
    return counts.join(med, "month", "left").select("month", "notes", "invoiced", "median_lag_hours")


def documents_in_local_window(docs: DataFrame, window: Window = COUNT_WINDOW) -> DataFrame:
    return docs.where(window.test()).groupBy("doctype", "is_return", "docstatus").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("grand_total").cast("decimal(28,2)").alias("grand_total"))


# ---------------------------------------------------------------- entry points

def _audits(t: Tables):
    return (audit_invoice_prices(t.billing_docs, t.billing_lines, t.item_prices),
            audit_credit_note_prices(t.billing_docs, t.billing_lines, t.item_prices))


def run_audit_invoice_prices(spark: SparkSession, root: str) -> DataFrame:
    return _audits(Tables(spark, root))[0]


def run_audit_credit_note_prices(spark: SparkSession, root: str) -> DataFrame:
    return _audits(Tables(spark, root))[1]


def run_correct_invoices(spark: SparkSession, root: str) -> DataFrame:
    return correct_invoices(_audits(Tables(spark, root))[0])


def run_correct_credit_notes(spark: SparkSession, root: str) -> DataFrame:
    return correct_credit_notes(_audits(Tables(spark, root))[1])


def _originals(spark: SparkSession, root: str) -> DataFrame:
    inv, cn = _audits(Tables(spark, root))
    return per_original(corrections_with_kind(inv, cn))


def run_price_correction_summary(spark: SparkSession, root: str) -> DataFrame:
    return correction_summary(_originals(spark, root))


def run_excess_billed_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return excess_by_customer(_originals(spark, root))


def run_correction_progress(spark: SparkSession, root: str) -> DataFrame:
    return correction_progress(_originals(spark, root))


def run_reprice_delivery_notes(spark: SparkSession, root: str) -> DataFrame:
    return reprice_delivery_notes_job(spark, Tables(spark, root), new_run_dir(spark, "reprice_delivery_notes"))


def run_delivery_note_reprice_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reprice_totals(t.billing_docs, t.billing_lines, t.item_prices, t.erp_items)


def run_recompute_retail_totals(spark: SparkSession, root: str) -> DataFrame:
    return recompute_retail_totals_job(spark, Tables(spark, root), new_run_dir(spark, "retail_totals"))


def run_tcs_reversal_notes(spark: SparkSession, root: str) -> DataFrame:
    return tcs_reversal_job(spark, Tables(spark, root), new_run_dir(spark, "tcs_reversal"))


def run_header_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return header_total_mismatch(t.billing_docs, t.billing_lines)


def run_unbilled_delivery_notes(spark: SparkSession, root: str) -> DataFrame:
    return unbilled_delivery_notes(Tables(spark, root).billing_docs)


def run_delivery_invoice_qty_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_invoice_qty_mismatch(t.billing_docs, t.billing_lines)


def run_delivery_to_invoice_lag(spark: SparkSession, root: str) -> DataFrame:
    return delivery_to_invoice_lag(Tables(spark, root).billing_docs)


def run_documents_in_local_window(spark: SparkSession, root: str) -> DataFrame:
    return documents_in_local_window(Tables(spark, root).billing_docs)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Written independently of the DataFrame plans above, over views named like the tables.
# Windows are given as their UTC bounds (Asia/Kolkata is UTC+05:30 all year).


_AUDITED = """
SELECT p.name AS line, p.parent, p.customer, p.item_code, p.qty, p.rate, p.retail_rate, p.list_rate,
       p.list_retail_rate,
       CASE WHEN p.list_rate IS NULL OR p.list_retail_rate IS NULL THEN 'no_price' ELSE 'wrong' END AS status
FROM priced p
WHERE p.parent IN (SELECT name FROM cand)
  AND (p.list_rate IS NULL OR p.list_retail_rate IS NULL OR p.rate <> p.list_rate OR p.retail_rate IS NULL
       OR p.retail_rate <> p.list_retail_rate)
"""

_INVOICE_CANDIDATES = """,
cand AS (
  SELECT name FROM billing_docs
  WHERE doctype = 'Sales Invoice' AND is_return = 0 AND (
    delivery_challan IN (SELECT name FROM billing_docs WHERE doctype = 'Delivery Note'
                         AND creation >= TIMESTAMP '2023-12-31 18:30:00' AND creation < TIMESTAMP '2024-03-31 18:30:00')
    OR (creation >= TIMESTAMP '2023-12-31 18:30:00' AND creation < TIMESTAMP '2024-03-31 18:30:00'
        AND dsd_reference IS NOT NULL AND dsd_reference <> '')))
"""

_CREDIT_NOTE_CANDIDATES = """,
cand AS (
  SELECT name FROM billing_docs
  WHERE doctype = 'Sales Invoice' AND is_return = 1
    AND creation >= TIMESTAMP '2023-12-31 18:30:00' AND creation < TIMESTAMP '2024-03-31 18:30:00')
"""

AUDIT_INVOICE_PRICES_SQL = PRICE_PAIRS_SQL + _INVOICE_CANDIDATES + _AUDITED
AUDIT_CREDIT_NOTE_PRICES_SQL = PRICE_PAIRS_SQL + _CREDIT_NOTE_CANDIDATES + _AUDITED


def _pairs_sql(credit_at_list: bool) -> str:
    cn = ("qty", "list_rate", "list_retail_rate") if credit_at_list else ("-qty", "rate", "retail_rate")
    iv = ("-qty", "rate", "retail_rate") if credit_at_list else ("qty", "list_rate", "list_retail_rate")
    return f"""
SELECT parent AS original, 'credit_note' AS kind, line AS source_line, 'CN-FIX-' || parent AS doc_name, item_code,
       CAST({cn[0]} AS DECIMAL(18,3)) AS qty, {cn[1]} AS rate, {cn[2]} AS retail_rate,
       CAST(round(CAST({cn[0]} AS DECIMAL(18,3)) * {cn[1]}, 2) AS DECIMAL(18,2)) AS amount, customer
FROM audit WHERE status = 'wrong'
UNION ALL
SELECT parent, 'invoice', line, 'SI-FIX-' || parent, item_code,
       CAST({iv[0]} AS DECIMAL(18,3)), {iv[1]}, {iv[2]},
       CAST(round(CAST({iv[0]} AS DECIMAL(18,3)) * {iv[1]}, 2) AS DECIMAL(18,2)), customer
FROM audit WHERE status = 'wrong'
"""


def _with_audit(cands: str) -> str:
    return PRICE_PAIRS_SQL + cands + ", audit AS (" + _AUDITED + ")"


CORRECT_INVOICES_SQL = (_with_audit(_INVOICE_CANDIDATES)
                        + "SELECT original, kind, source_line, doc_name, item_code, qty, rate, retail_rate, amount "
                        + "FROM (" + _pairs_sql(False) + ")")
CORRECT_CREDIT_NOTES_SQL = (_with_audit(_CREDIT_NOTE_CANDIDATES)
                            + "SELECT original, kind, source_line, doc_name, item_code, qty, rate, retail_rate, "
                            + "amount FROM (" + _pairs_sql(True) + ")")

_ALL_CORRECTIONS = ("WITH inv AS (" + CORRECT_INVOICES_SQL.replace("SELECT original, kind, source_line, doc_name, "
                                                                   "item_code, qty, rate, retail_rate, amount FROM",
                                                                   "SELECT * FROM") + "), "
                    + "cn AS (" + CORRECT_CREDIT_NOTES_SQL.replace("SELECT original, kind, source_line, doc_name, "
                                                                   "item_code, qty, rate, retail_rate, amount FROM",
                                                                   "SELECT * FROM") + "), "
                    + "corr AS (SELECT 'invoice' AS source_kind, * FROM inv UNION ALL "
                    + "SELECT 'credit_note', * FROM cn)\n")

PRICE_CORRECTION_SUMMARY_SQL = _ALL_CORRECTIONS + """
SELECT k.source_kind,
       CAST(coalesce(count(DISTINCT c.original), 0) AS BIGINT) AS wrong_documents,
       CAST(coalesce(count(DISTINCT c.source_line), 0) AS BIGINT) AS wrong_lines,
       CAST(coalesce(sum(c.amount) FILTER (WHERE c.kind = 'credit_note'), 0) AS DECIMAL(28,2)) AS credit_total,
       CAST(coalesce(sum(c.amount) FILTER (WHERE c.kind = 'invoice'), 0) AS DECIMAL(28,2)) AS invoice_total,
       CAST(-coalesce(sum(c.amount) FILTER (WHERE c.kind = 'credit_note'), 0)
            - coalesce(sum(c.amount) FILTER (WHERE c.kind = 'invoice'), 0) AS DECIMAL(28,2)) AS excess_billed
FROM (VALUES ('invoice'), ('credit_note')) k(source_kind) LEFT JOIN corr c ON c.source_kind = k.source_kind
GROUP BY k.source_kind
"""

EXCESS_BILLED_BY_CUSTOMER_SQL = _ALL_CORRECTIONS + """
SELECT customer, count(DISTINCT original) AS wrong_documents, count(DISTINCT source_line) AS wrong_lines,
       CAST(-coalesce(sum(amount) FILTER (WHERE kind = 'credit_note'), 0)
            - coalesce(sum(amount) FILTER (WHERE kind = 'invoice'), 0) AS DECIMAL(28,2)) AS excess_billed
FROM corr GROUP BY customer
"""

_ORIGINALS = _ALL_CORRECTIONS.rstrip() + """,
orig AS (
  SELECT original, source_kind, any_value(customer) AS customer, count(*) FILTER (WHERE kind = 'credit_note') AS lines,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'credit_note'), 0) AS DECIMAL(28,2)) AS credit_total,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'invoice'), 0) AS DECIMAL(28,2)) AS invoice_total
  FROM corr GROUP BY original, source_kind)
"""

PRICE_CORRECTION_RUN_SQL = _ORIGINALS + """
SELECT original, source_kind, customer, lines, 'CN-FIX-' || original AS credit_note_name,
       'SI-FIX-' || original AS invoice_name, credit_total, invoice_total,
       CAST(-credit_total - invoice_total AS DECIMAL(28,2)) AS excess_billed
FROM orig
"""

CORRECTION_PROGRESS_SQL = _ORIGINALS + """
SELECT source_kind, original,
       row_number() OVER w AS position, count(*) OVER (PARTITION BY source_kind) AS n,
       CAST(-credit_total - invoice_total AS DECIMAL(28,2)) AS excess_billed,
       CAST(sum(-credit_total - invoice_total) OVER w AS DECIMAL(28,2)) AS cumulative_excess,
       CAST(sum(lines) OVER w AS BIGINT) AS cumulative_lines
FROM orig
WINDOW w AS (PARTITION BY source_kind ORDER BY original ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_REPRICED = PRICE_PAIRS_SQL + """,
notes AS (
  SELECT name, customer FROM billing_docs
  WHERE doctype = 'Delivery Note' AND recon_completed = 0
    AND creation >= TIMESTAMP '2023-12-31 18:30:00' AND creation < TIMESTAMP '2024-03-24 18:30:00'),
rebuilt AS (
  SELECT p.parent AS note, p.name AS line, p.item_code, p.qty, p.amount, p.rate AS old_rate,
         coalesce(p.list_rate, p.rate) AS new_rate, p.retail_rate AS old_retail_rate,
         coalesce(p.list_retail_rate, p.retail_rate) AS new_retail_rate, i.gst_percentage
  FROM priced p JOIN notes n ON n.name = p.parent LEFT JOIN erp_items i ON i.item_code = p.item_code)
"""

REPRICE_DELIVERY_NOTES_SQL = _REPRICED + """
SELECT note, line, item_code, qty, old_rate, new_rate, old_retail_rate, new_retail_rate, gst_percentage
FROM rebuilt
WHERE old_rate IS DISTINCT FROM new_rate OR old_retail_rate IS DISTINCT FROM new_retail_rate
"""

DELIVERY_NOTE_REPRICE_TOTALS_SQL = _REPRICED + """
SELECT n.name AS note, n.customer, CAST(count(r.line) AS BIGINT) AS lines,
       CAST(count(r.line) FILTER (WHERE r.old_rate IS DISTINCT FROM r.new_rate
                                  OR r.old_retail_rate IS DISTINCT FROM r.new_retail_rate) AS BIGINT) AS changed_lines,
       CAST(coalesce(sum(r.amount), 0) AS DECIMAL(28,2)) AS before,
       CAST(coalesce(sum(round(r.qty * r.new_rate, 2)), 0) AS DECIMAL(28,2)) AS after,
       CAST(coalesce(sum(r.amount), 0) - coalesce(sum(round(r.qty * r.new_rate, 2)), 0) AS DECIMAL(28,2)) AS delta
FROM notes n LEFT JOIN rebuilt r ON r.note = n.name
GROUP BY n.name, n.customer
"""

# Exact integer arithmetic: rate in millionths, then the line amount in cents, halves away from zero.
RECOMPUTE_RETAIL_TOTALS_SQL = """
WITH inv AS (SELECT name, net_total FROM billing_docs
             WHERE doctype = 'Sales Invoice' AND docstatus = 1 AND is_return = 0),
l AS (
  SELECT parent, amount, net_amount, retail_rate, qty, gst_percentage,
         CAST(retail_rate * 100 AS HUGEINT) * 100000000 AS num,
         10000 + CAST(gst_percentage * 100 AS HUGEINT) AS den
  FROM billing_lines WHERE parent IN (SELECT name FROM inv)),
l2 AS (
  SELECT *, sign(num) * ((abs(num) * 2 + den) // (den * 2)) AS rate_micro FROM l),
l3 AS (
  SELECT *, rate_micro * CAST(qty * 1000 AS HUGEINT) AS v FROM l2),
per AS (
  SELECT parent,
         sum(sign(v) * ((abs(v) * 2 + 10000000) // 20000000)) AS net_cents,
         sum(amount - net_amount) AS tax,
         sum(round(retail_rate * qty, 2)) AS gross,
         bool_or(retail_rate IS NULL OR gst_percentage IS NULL) AS bad
  FROM l3 GROUP BY parent)
SELECT i.name, CASE WHEN coalesce(p.bad, false) THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN NOT coalesce(p.bad, false) THEN CAST(coalesce(p.net_cents, 0) AS DECIMAL(28,0)) / 100 END
         ::DECIMAL(28,2) AS retail_net_total,
       CASE WHEN NOT coalesce(p.bad, false) THEN CAST(coalesce(p.tax, 0) AS DECIMAL(28,2)) END
         AS retail_total_taxes_and_charges,
       CASE WHEN NOT coalesce(p.bad, false) THEN CAST(coalesce(p.gross, 0) AS DECIMAL(28,2)) END AS retail_grand_total,
       CASE WHEN NOT coalesce(p.bad, false)
            THEN CAST(i.net_total - CAST(coalesce(p.net_cents, 0) AS DECIMAL(28,0)) / 100 AS DECIMAL(28,2)) END
         AS retail_discount_amount
FROM inv i LEFT JOIN per p ON p.parent = i.name
"""

TCS_REVERSAL_NOTES_SQL = """
WITH t AS (
  SELECT customer, sum(tcs_amount) AS s FROM billing_docs
  WHERE doctype = 'Sales Invoice' AND is_return = 0 AND docstatus = 1
    AND creation >= TIMESTAMP '2023-03-31 18:30:00' AND creation < TIMESTAMP '2024-03-31 18:30:00'
  GROUP BY customer HAVING sum(tcs_amount) > 0)
SELECT t.customer, s.abbreviation, 'TCS reversal FY24 ' || s.abbreviation AS reference,
       CAST(-t.s AS DECIMAL(28,2)) AS tcs, CAST(-30.00 - t.s AS DECIMAL(28,2)) AS grand_total_new,
       CAST(round_even(CAST(-30.00 - t.s AS DECIMAL(28,2)), 0) AS BIGINT) AS rounded_grand_total
FROM t LEFT JOIN stores s ON s.store_id = t.customer
"""

HEADER_TOTAL_MISMATCH_SQL = """
WITH s AS (SELECT parent, sum(amount) AS a, sum(net_amount) AS n FROM billing_lines GROUP BY parent)
SELECT d.name, d.doctype, d.grand_total, CAST(coalesce(s.a, 0) AS DECIMAL(28,2)) AS lines_amount,
       d.net_total, CAST(coalesce(s.n, 0) AS DECIMAL(28,2)) AS lines_net_amount
FROM billing_docs d LEFT JOIN s ON s.parent = d.name
WHERE d.grand_total <> coalesce(s.a, 0) OR d.net_total <> coalesce(s.n, 0)
"""

UNBILLED_DELIVERY_NOTES_SQL = """
SELECT name, customer, creation, grand_total FROM billing_docs d
WHERE doctype = 'Delivery Note' AND docstatus = 1
  AND NOT EXISTS (SELECT 1 FROM billing_docs s WHERE s.doctype = 'Sales Invoice' AND s.docstatus = 1
                  AND s.delivery_challan = d.name)
"""

DELIVERY_INVOICE_QTY_MISMATCH_SQL = """
WITH pairs AS (
  SELECT s.name AS invoice, s.delivery_challan AS note FROM billing_docs s
  WHERE s.doctype = 'Sales Invoice' AND s.is_return = 0 AND s.docstatus = 1
    AND s.delivery_challan IN (SELECT name FROM billing_docs WHERE doctype = 'Delivery Note')),
q AS (SELECT parent, item_code, sum(qty) AS q FROM billing_lines GROUP BY parent, item_code),
si AS (SELECT p.invoice, p.note, q.item_code, q.q FROM pairs p JOIN q ON q.parent = p.invoice),
dn AS (SELECT p.invoice, p.note, q.item_code, q.q FROM pairs p JOIN q ON q.parent = p.note),
j AS (
  SELECT coalesce(si.invoice, dn.invoice) AS invoice, coalesce(si.note, dn.note) AS note,
         coalesce(si.item_code, dn.item_code) AS item_code,
         CAST(coalesce(dn.q, 0) AS DECIMAL(28,3)) AS dn_qty, CAST(coalesce(si.q, 0) AS DECIMAL(28,3)) AS si_qty
  FROM si FULL OUTER JOIN dn ON si.invoice = dn.invoice AND si.item_code = dn.item_code)
SELECT * FROM j WHERE dn_qty <> si_qty
"""

DELIVERY_TO_INVOICE_LAG_SQL = """
WITH n AS (SELECT name, creation, strftime(creation + INTERVAL 330 MINUTE, '%Y-%m') AS month
           FROM billing_docs WHERE doctype = 'Delivery Note' AND docstatus = 1),
f AS (SELECT delivery_challan AS name, min(creation) AS inv_at FROM billing_docs
      WHERE doctype = 'Sales Invoice' AND docstatus = 1 AND is_return = 0 GROUP BY delivery_challan),
j AS (SELECT n.month, n.name, f.inv_at,
             CAST(epoch_us(f.inv_at) - epoch_us(n.creation) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS lag
      FROM n LEFT JOIN f ON f.name = n.name),
r AS (SELECT month, lag, row_number() OVER (PARTITION BY month ORDER BY lag, name) AS pos,
             count(*) OVER (PARTITION BY month) AS k FROM j WHERE inv_at IS NOT NULL),
m AS (SELECT month, lag FROM r WHERE pos = CAST(ceil(k / 2.0) AS BIGINT))
SELECT c.month, c.notes, c.invoiced, m.lag AS median_lag_hours
FROM (SELECT month, count(*) AS notes, count(inv_at) AS invoiced FROM j GROUP BY month) c
LEFT JOIN m ON m.month = c.month
"""

DOCUMENTS_IN_LOCAL_WINDOW_SQL = """
SELECT doctype, is_return, docstatus, count(*) AS documents, CAST(sum(grand_total) AS DECIMAL(28,2)) AS grand_total
FROM billing_docs
WHERE creation >= TIMESTAMP '2024-01-09 18:30:00' AND creation < TIMESTAMP '2024-01-11 18:30:00'
GROUP BY doctype, is_return, docstatus
"""


# ---------------------------------------------------------------- the whole correction run

def correction_documents(corrections: DataFrame) -> DataFrame:
    """One row per new document with its header fields and its lines as an array, so both
    documents of every pair, headers and lines, are written in one write."""
    line = F.struct("source_line", "item_code", "qty", "rate", "retail_rate", "amount")
    return corrections.groupBy("doc_name", "kind", "original", "source_kind", "customer").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.array_sort(F.collect_list(line)).alias("lines"))


def run_price_correction(spark: SparkSession, t: Tables, out: str, window: Window = AUDIT_WINDOW) -> DataFrame:
    """Audit, build correcting pairs, and write them under ``out``; safe to rerun.

    Each step adds what its table lacks: documents not yet written, rejected lines not yet
    listed, and to the ledger every original whose documents are written. A run that was
    stopped anywhere is thus completed by the next, and nothing is corrected twice.
    Writes ``documents``, ``rejects`` (lines without a list price), ``ledger`` and
    ``summary``; returns the originals that this run added to the ledger.
    """
    run_id = uuid.uuid4().hex
    inv = audit_invoice_prices(t.billing_docs, t.billing_lines, t.item_prices, window).withColumn(
        "source_kind", F.lit("invoice"))
    cn = audit_credit_note_prices(t.billing_docs, t.billing_lines, t.item_prices, window).withColumn(
        "source_kind", F.lit("credit_note"))
    audited = cut_lineage(inv.unionByName(cn))
    done = stored_rows(spark, f"{out}/ledger", "original string").withColumnRenamed("original", "parent")
    todo = cut_lineage(audited.join(done, "parent", "left_anti"))
    corr = corrections_with_kind(todo.where(F.col("source_kind") == "invoice"),
                                 todo.where(F.col("source_kind") == "credit_note"))
    missing_rows(correction_documents(corr), f"{out}/documents", ["doc_name"]).write.mode("append").parquet(f"{out}/documents")
    missing_rows(todo.where(F.col("status") == "no_price"), f"{out}/rejects", ["line"]).write.mode("append").parquet(f"{out}/rejects")
    written = missing_rows(spark.read.parquet(f"{out}/documents"), f"{out}/ledger", ["original"])
    lines = written.select("original", "source_kind", "customer", "kind", F.inline("lines"))
    originals = per_original(lines).withColumn("run_id", F.lit(run_id))
    originals.write.mode("append").parquet(f"{out}/ledger")
    result = spark.read.parquet(f"{out}/ledger").where(F.col("run_id") == run_id).drop("run_id")
    write_table(correction_summary(result), f"{out}/summary/run_id={run_id}")
    return result


# ---------------------------------------------------------------- write jobs

def reprice_delivery_notes_job(spark: SparkSession, t: Tables, out: str, window: Window = REPRICE_WINDOW) -> DataFrame:
    """Write the next line-table version with every selected note's lines rebuilt, and the
    lines whose prices move; returns the moved lines as written."""
    notes = reprice_selection(t.billing_docs, window)
    rebuilt = cut_lineage(reprice_lines(notes, t.billing_lines, t.item_prices, t.erp_items))
    write_table(rebuilt_line_table(t.billing_lines, notes, rebuilt), f"{out}/billing_lines")
    return write_table(moved_lines(rebuilt), f"{out}/moved_lines")


def recompute_retail_totals_job(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the four retail fields back to the invoice headers (a new header version) and
    the failed invoices separately; returns the recomputed values as written."""
    res = write_table(recompute_retail_totals(t.billing_docs, t.billing_lines), f"{out}/retail_totals")
    fields = ["retail_net_total", "retail_total_taxes_and_charges", "retail_grand_total", "retail_discount_amount"]
    heads = t.billing_docs.join(res.where(F.col("status") == "ok").select("name", *fields), "name", "left")
    write_table(heads, f"{out}/billing_docs")
    write_table(res.where(F.col("status") == "failed").select("name"), f"{out}/failed_invoices")
    return res


def tcs_reversal_job(spark: SparkSession, t: Tables, out: str, fy: Window = FY24, label: str = "FY24") -> DataFrame:
    """Write one draft reversal credit note per store; returns the notes as written."""
    notes = write_table(tcs_reversal_notes(t.billing_docs, t.stores, fy, label), f"{out}/notes")
    write_table(tcs_draft_documents(notes), f"{out}/draft_documents")
    return notes


def run_price_correction_run(spark: SparkSession, root: str) -> DataFrame:
    return run_price_correction(spark, Tables(spark, root), new_run_dir(spark, "price_correction"))
