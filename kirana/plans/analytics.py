"""Billing analytics: sketches over lines, monthly and per-item summaries, and a weekly
demand forecast. Aggregations combine map-side, so an item holding a large share of all
lines costs no more than any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kirana.functions import local_month, local_week_start
from kirana.plans.billing import SI, price_status
from kirana.plans.prices import PRICE_PAIRS_SQL, attach_list_prices, prices_by_item
from kirana.operators import hot_keys, salted_lookup
from kirana.session import cut_lineage
from kirana.sources import Tables


def _invoice_lines(docs: DataFrame, lines: DataFrame, cond=None, head_cols=("customer",)) -> DataFrame:
    """Lines of sales invoices meeting ``cond`` with the chosen header columns."""
    d = docs.where(F.col("doctype") == SI)
    if cond is not None:
        d = d.where(cond)
    heads = d.select(F.col("name").alias("parent"), *head_cols)
    return lines.join(heads, "parent")


# ---------------------------------------------------------------- sketches

def approx_distinct_stores_per_item(docs: DataFrame, lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct stores billed per item with a mergeable HyperLogLog
    sketch: small per group while cardinalities are low, bounded when they grow."""
    ln = _invoice_lines(docs, lines.select("parent", "item_code"))
    return ln.groupBy("item_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer"), lg_k)).cast("double").alias("stores_estimate"))


def approx_rate_quantiles_per_item(docs: DataFrame, lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of billed rates per item with a bounded-memory quantile
    summary (rank error about ``1 / accuracy`` of the item's lines)."""
    ln = _invoice_lines(docs, lines.select("parent", "item_code", "rate"),
                        (F.col("docstatus") == 1) & (F.col("is_return") == 0), head_cols=())
    q = F.percentile_approx(F.col("rate"), [0.5, 0.9], accuracy)
    return ln.groupBy("item_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "item_code", "n", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"))


def heavy_hitter_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items on at least ``share`` of all billing lines, with their line counts. Counts are
    combined map-side per item, then compared with the one-row grand total."""
    per = lines.groupBy("item_code").agg(F.count(F.lit(1)).alias("c"))
    total = lines.agg(F.count(F.lit(1)).alias("n"))
    return (per.crossJoin(F.broadcast(total)).where(F.col("c") >= F.lit(share) * F.col("n"))
            .select("item_code", F.col("c").cast("double").alias("lines_estimate")))


# ---------------------------------------------------------------- summaries

def return_rate_by_item(docs: DataFrame, lines: DataFrame) -> DataFrame:
    ln = _invoice_lines(docs, lines.select("parent", "item_code", "qty"), F.col("docstatus") == 1,
                        head_cols=("is_return",))
    agg = ln.groupBy("item_code").agg(
        F.coalesce(F.sum(F.when(F.col("is_return") == 0, F.col("qty"))), F.lit(0)).cast("decimal(28,3)").alias("sold_qty"),
        F.coalesce(-F.sum(F.when(F.col("is_return") == 1, F.col("qty"))), F.lit(0)).cast("decimal(28,3)")
        .alias("returned_qty"))
    rate = F.when(F.col("sold_qty") != 0, F.col("returned_qty").cast("double") / F.col("sold_qty").cast("double"))
    return agg.withColumn("return_rate", rate)


def customer_monthly_billing(docs: DataFrame) -> DataFrame:
    d = docs.where((F.col("doctype") == SI) & (F.col("docstatus") == 1)).withColumn("month", local_month("creation"))
    inv, ret = F.col("is_return") == 0, F.col("is_return") == 1
    out = d.groupBy("customer", "month").agg(
        F.count_if(inv).alias("invoices"), F.count_if(ret).alias("credit_notes"),
        F.coalesce(F.sum(F.when(inv, F.col("grand_total"))), F.lit(0)).cast("decimal(28,2)").alias("gross"),
        F.coalesce(F.sum(F.when(ret, F.col("grand_total"))), F.lit(0)).cast("decimal(28,2)").alias("returns"))
    return out.withColumn("net", (F.col("gross") + F.col("returns")).cast("decimal(28,2)"))


def top_items_by_revenue(docs: DataFrame, lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the highest billed revenue: the limit is the report. Spark keeps
    a top-k per partition and merges them, never sorting all items in one task."""
    ln = _invoice_lines(docs, lines.select("parent", "item_code", "amount"),
                        (F.col("docstatus") == 1) & (F.col("is_return") == 0), head_cols=())
    per = ln.groupBy("item_code").agg(F.sum("amount").cast("decimal(28,2)").alias("revenue"),
                                      F.count(F.lit(1)).alias("lines"))
    top = per.orderBy(F.col("revenue").desc(), F.col("item_code").asc()).limit(k)
    w = W.orderBy(F.col("revenue").desc(), F.col("item_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_code", "revenue", "lines")


def item_price_error_rate(docs: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    ln = _invoice_lines(docs, lines.select("parent", "item_code", "rate", "retail_rate"), F.col("is_return") == 0)
    priced = attach_list_prices(ln, prices_by_item(prices), lines)
    st = price_status(F.col("rate"), F.col("retail_rate"), F.col("list_rate"), F.col("list_retail_rate"))
    has_price = F.col("list_rate").isNotNull() & F.col("list_retail_rate").isNotNull()
    agg = priced.withColumn("st", st).groupBy("item_code").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(has_price).alias("priced_lines"),
        F.count_if(F.col("st") == "wrong").alias("wrong_lines"))
    return agg.withColumn("error_rate", F.when(F.col("priced_lines") > 0,
                                               F.col("wrong_lines").cast("double") / F.col("priced_lines")))


def gst_collected_by_rate(docs: DataFrame, lines: DataFrame) -> DataFrame:
    ln = _invoice_lines(docs, lines.select("parent", "gst_percentage", "amount", "net_amount"),
                        F.col("docstatus") == 1, head_cols=("creation",))
    return ln.groupBy(local_month("creation").alias("month"), "gst_percentage").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast("decimal(28,2)").alias("taxable"),
        F.sum(F.col("amount") - F.col("net_amount")).cast("decimal(28,2)").alias("tax"))


# ---------------------------------------------------------------- demand forecast

FORECAST_WEEKS = 8
WEEKLY_FADES = (0, 0.5, 0.7, 0.8, 0.9, 0.95, 1)


def weekly_demand(docs: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Billed quantity per product and local Monday-based week of submitted invoices. A
    variant's product is its template; an item without one is its own product."""
    ln = _invoice_lines(docs, lines.select("parent", "item_code", "qty"),
                        (F.col("docstatus") == 1) & (F.col("is_return") == 0), head_cols=("creation",))
    tmpl = items.select("item_code", "variant_of")
    # A staple item carries a large share of the lines: spread it over tasks.
    hot = hot_keys(lines.select("item_code"), "item_code")  # counted on the raw line column
    ln = salted_lookup(ln, tmpl, "item_code", hot=hot).withColumn("product", F.coalesce("variant_of", "item_code"))
    return ln.groupBy("product", local_week_start("creation").alias("week_start")).agg(
        F.sum("qty").cast("double").alias("qty"),
        F.max("creation").alias("_last"))


def weekly_demand_forecast(docs: DataFrame, lines: DataFrame, items: DataFrame,
                           horizon: int = FORECAST_WEEKS, fades=WEEKLY_FADES) -> DataFrame:
    """Forecast the last ``horizon`` complete weeks from all the weeks before them.

    A candidate forecasts one level per product: the mean of its training weeks, missing ones
    counting as 0, where each week weighs ``fade`` times the week after it. Its second form
    forecasts 0 for a product not sold in at least half of its weeks, so weighted, which suits
    products with rare sales. Fade 0 repeats the last week, fade 1 is the plain mean.

    The candidate is learned by backtest: each one forecasts the last ``horizon`` training
    weeks from those before them, and the one with the least total absolute error over all
    products is used. Everything is a plain sum per product, over every training week.
    """
    # One row per product and week: far smaller than the lines, and read twice below.
    wk = cut_lineage(weekly_demand(docs, lines, items))
    # Start of the last complete week: the data runs up to its latest local creation.
    latest = F.convert_timezone(F.lit("UTC"), F.lit("Asia/Kolkata"), F.col("_max") + F.expr("INTERVAL 1 MICROSECOND"))
    bounds = wk.agg(F.max("_last").alias("_max"), F.min("week_start").alias("_first")).select(
        F.date_sub(F.date_trunc("week", latest).cast("date"), 7).alias("last_week"), "_first").withColumn(
        "weeks", F.datediff("last_week", "_first") / 7 - (horizon - 1))
    # t = weeks before the last training week; test weeks are negative.
    wk = (wk.drop("_last").crossJoin(F.broadcast(bounds.select("last_week")))
          .withColumn("t", (F.datediff(F.col("last_week"), F.col("week_start")) / 7).cast("int") - horizon)
          .where("t >= 0"))

    def faded(value: Column, fade: float, start: int) -> Column:
        """The sum of ``value`` over weeks from ``start`` back, each weighing less than the one after it."""
        return F.sum(F.when(F.col("t") >= start, value * F.pow(F.lit(float(fade)), F.col("t") - start)).otherwise(0.0))

    sold = (F.col("qty") > 0).cast("double")
    sums = [faded(v, f, start).alias(f"{name}{i}_{start}") for i, f in enumerate(fades) for start in (0, horizon)
            for name, v in (("qty", F.col("qty")), ("sold", sold))]
    actual = [F.sum(F.when(F.col("t") == i, F.col("qty")).otherwise(0.0)).alias(f"week{i}") for i in range(horizon)]
    # Scored for every candidate and read again for the forecast.
    products = cut_lineage(wk.groupBy("product").agg(F.sum("qty").alias("total"), *sums, *actual).where("total > 0")
                           .crossJoin(F.broadcast(bounds)))

    def level(i: int, sparse: bool, start: int) -> Column:
        n = F.greatest(F.col("weeks") - start, F.lit(1.0))
        weight = n if fades[i] == 1 else (1 - F.pow(F.lit(float(fades[i])), n)) / (1 - fades[i])
        mean = F.greatest(F.col(f"qty{i}_{start}") / weight, F.lit(0.0))
        return F.when(F.col(f"sold{i}_{start}") * 2 >= weight, mean).otherwise(0.0) if sparse else mean

    candidates = [(i, sparse) for i in range(len(fades)) for sparse in (False, True)]
    errors = products.agg(*[F.sum(sum(F.abs(level(*c, horizon) - F.col(f"week{w}")) for w in range(horizon))).alias(f"e{k}")
                            for k, c in enumerate(candidates)])
    best = errors.select(F.array_min(F.array(*[F.struct(F.col(f"e{k}").alias("error"), F.lit(k).alias("k"))
                                               for k in range(len(candidates))]))["k"].alias("choice"))
    forecast = F.coalesce(*[F.when(F.col("choice") == k, level(*c, 0)) for k, c in enumerate(candidates)])
    weeks = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda i: F.date_sub(F.col("last_week"), i * 7))
    return (products.crossJoin(F.broadcast(best))
            .select("product", F.explode(weeks).alias("week_start"), forecast.alias("forecast_qty")))


def forecast_quality(docs: DataFrame, lines: DataFrame, items: DataFrame, forecast: DataFrame) -> DataFrame:
    """Absolute error of ``forecast`` over actual test-week quantity, divided by the actual
    total, next to the same ratio for repeating each product's last training week."""
    wk = weekly_demand(docs, lines, items).drop("_last")
    f = forecast.join(wk, ["product", "week_start"], "left").withColumn("a", F.coalesce("qty", F.lit(0.0)))
    last_week = forecast.agg(F.min("week_start").alias("first_test"))
    naive_level = (wk.crossJoin(F.broadcast(last_week))
                   .where(F.col("week_start") == F.date_sub(F.col("first_test"), 7))
                   .select("product", F.col("qty").alias("naive")))
    f = f.join(naive_level, "product", "left").withColumn("naive", F.coalesce("naive", F.lit(0.0)))
    return f.agg((F.sum(F.abs(F.col("forecast_qty") - F.col("a"))) / F.sum("a")).alias("forecast_ratio"),
                 (F.sum(F.abs(F.col("naive") - F.col("a"))) / F.sum("a")).alias("naive_ratio"))


# ---------------------------------------------------------------- entry points

def run_approx_distinct_stores_per_item(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_distinct_stores_per_item(t.billing_docs, t.billing_lines)


def run_approx_rate_quantiles_per_item(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_rate_quantiles_per_item(t.billing_docs, t.billing_lines)


def run_approx_heavy_hitter_items(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_items(Tables(spark, root).billing_lines)


def run_return_rate_by_item(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return return_rate_by_item(t.billing_docs, t.billing_lines)


def run_customer_monthly_billing(spark: SparkSession, root: str) -> DataFrame:
    return customer_monthly_billing(Tables(spark, root).billing_docs)


def run_top_items_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_items_by_revenue(t.billing_docs, t.billing_lines)


def run_item_price_error_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return item_price_error_rate(t.billing_docs, t.billing_lines, t.item_prices)


def run_gst_collected_by_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gst_collected_by_rate(t.billing_docs, t.billing_lines)


def run_weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weekly_demand_forecast(t.billing_docs, t.billing_lines, t.erp_items)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RETURN_RATE_BY_ITEM_SQL = """
WITH l AS (SELECT l.item_code, l.qty, d.is_return FROM billing_lines l JOIN billing_docs d ON d.name = l.parent
           WHERE d.doctype = 'Sales Invoice' AND d.docstatus = 1)
SELECT item_code,
       CAST(coalesce(sum(qty) FILTER (WHERE is_return = 0), 0) AS DECIMAL(28,3)) AS sold_qty,
       CAST(coalesce(-sum(qty) FILTER (WHERE is_return = 1), 0) AS DECIMAL(28,3)) AS returned_qty,
       CASE WHEN coalesce(sum(qty) FILTER (WHERE is_return = 0), 0) <> 0
            THEN CAST(coalesce(-sum(qty) FILTER (WHERE is_return = 1), 0) AS DOUBLE)
                 / CAST(sum(qty) FILTER (WHERE is_return = 0) AS DOUBLE) END AS return_rate
FROM l GROUP BY item_code
"""

CUSTOMER_MONTHLY_BILLING_SQL = """
SELECT customer, strftime(creation + INTERVAL 330 MINUTE, '%Y-%m') AS month,
       count(*) FILTER (WHERE is_return = 0) AS invoices, count(*) FILTER (WHERE is_return = 1) AS credit_notes,
       CAST(coalesce(sum(grand_total) FILTER (WHERE is_return = 0), 0) AS DECIMAL(28,2)) AS gross,
       CAST(coalesce(sum(grand_total) FILTER (WHERE is_return = 1), 0) AS DECIMAL(28,2)) AS returns,
       CAST(coalesce(sum(grand_total) FILTER (WHERE is_return = 0), 0)
            + coalesce(sum(grand_total) FILTER (WHERE is_return = 1), 0) AS DECIMAL(28,2)) AS net
FROM billing_docs WHERE doctype = 'Sales Invoice' AND docstatus = 1
GROUP BY ALL
"""

TOP_ITEMS_BY_REVENUE_SQL = """
WITH p AS (
  SELECT l.item_code, CAST(sum(l.amount) AS DECIMAL(28,2)) AS revenue, count(*) AS lines
  FROM billing_lines l JOIN billing_docs d ON d.name = l.parent
  WHERE d.doctype = 'Sales Invoice' AND d.docstatus = 1 AND d.is_return = 0 GROUP BY l.item_code)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, item_code) AS INTEGER) AS rank, item_code, revenue, lines
FROM p ORDER BY revenue DESC, item_code LIMIT 20
"""

GST_COLLECTED_BY_RATE_SQL = """
SELECT strftime(d.creation + INTERVAL 330 MINUTE, '%Y-%m') AS month, l.gst_percentage, count(*) AS lines,
       CAST(sum(l.net_amount) AS DECIMAL(28,2)) AS taxable, CAST(sum(l.amount - l.net_amount) AS DECIMAL(28,2)) AS tax
FROM billing_lines l JOIN billing_docs d ON d.name = l.parent
WHERE d.doctype = 'Sales Invoice' AND d.docstatus = 1
GROUP BY ALL
"""


def _error_rate_sql() -> str:
    return PRICE_PAIRS_SQL + """
SELECT p.item_code, count(*) AS lines,
       count(*) FILTER (WHERE p.list_rate IS NOT NULL AND p.list_retail_rate IS NOT NULL) AS priced_lines,
       count(*) FILTER (WHERE p.list_rate IS NOT NULL AND p.list_retail_rate IS NOT NULL
                        AND (p.rate <> p.list_rate OR p.retail_rate IS NULL OR p.retail_rate <> p.list_retail_rate))
         AS wrong_lines,
       CASE WHEN count(*) FILTER (WHERE p.list_rate IS NOT NULL AND p.list_retail_rate IS NOT NULL) > 0 THEN
         CAST(count(*) FILTER (WHERE p.list_rate IS NOT NULL AND p.list_retail_rate IS NOT NULL
                        AND (p.rate <> p.list_rate OR p.retail_rate IS NULL OR p.retail_rate <> p.list_retail_rate))
              AS DOUBLE)
         / count(*) FILTER (WHERE p.list_rate IS NOT NULL AND p.list_retail_rate IS NOT NULL) END AS error_rate
FROM priced p JOIN billing_docs d ON d.name = p.parent
WHERE d.doctype = 'Sales Invoice' AND d.is_return = 0
GROUP BY p.item_code
"""


ITEM_PRICE_ERROR_RATE_SQL = _error_rate_sql()
