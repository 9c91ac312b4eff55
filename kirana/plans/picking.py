"""Warehouse picking: validating pick submissions against container state, the container
lines and headers that accepted picks produce, releasing containers, and pick metrics.

Each pick submission is checked against its container: a container takes the
destination and block of its first accepted pick. Because an accepted pick must match
the container's destination and block, and both are always set on a pick, the state
never changes after the first accepted pick. The whole sequential fold is therefore
two aggregates per container: the first pick whose item passes the item checks fixes
the state, and every later pick is compared with it. Per-container aggregates combine
map-side, so a container with a very large number of picks is still split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions import local_date, map_attribute
from kirana.operators import delete_matching, hot_keys, keep_first, keep_last, salted_lookup, upsert
from kirana.session import cut_lineage, new_run_dir
from kirana.sources import Tables, write_table

DN = "Delivery Note"


def submissions(picks: DataFrame) -> DataFrame:
    """One row per pick_id: client retries repeat a submission as identical rows."""
    return picks.dropDuplicates(["pick_id"])


def item_check(subs: DataFrame, items: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``item_fail``: 'template' when the picked item is a template, 'variant_of' when it is
    unknown or a variant of another product than the requested one; null when it passes."""
    it = items.select(F.col("item_code").alias("item"), "has_variants", "variant_of", F.lit(True).alias("_known"))
    # Streams cannot count a micro-batch ahead; batches spread a much-picked item over tasks.
    j = subs.join(it, "item", "left") if subs.isStreaming else salted_lookup(subs, it, "item", hot=hot)
    fail = (F.when(F.col("has_variants") == 1, F.lit("template"))
            .when(F.col("_known").isNull() | ~F.col("variant_of").eqNullSafe(F.col("requested_product_code")),
                  F.lit("variant_of")))
    return j.withColumn("item_fail", fail).drop("has_variants", "variant_of", "_known")


def validate_picks(picks: DataFrame, items: DataFrame) -> DataFrame:
    """Every submission with its status: accepted, or the first failing check among
    destination, block, template and variant_of, in container arrival (seq) order."""
    hot = hot_keys(picks.select("item"), "item")  # counted on the raw column, copies included
    subs = item_check(submissions(picks), items, hot)
    first = (subs.where(F.col("item_fail").isNull())
             .groupBy("container")
             .agg(F.min_by(F.struct("seq", "pick_id", "destination", "sk_block"), F.struct("seq", "pick_id"))
                  .alias("_f"))
             .select("container", F.col("_f.seq").alias("_seq0"), F.col("_f.pick_id").alias("_pick0"),
                     F.col("_f.destination").alias("_dest0"), F.col("_f.sk_block").alias("_block0")))
    # One container may hold a large share of the picks.
    j = salted_lookup(subs, first, "container", hot=hot_keys(picks.select("container"), "container"))
    after = F.col("_seq0").isNotNull() & (F.struct("seq", "pick_id") > F.struct("_seq0", "_pick0"))
    status = (F.when(after & ~F.col("destination").eqNullSafe(F.col("_dest0")), F.lit("destination"))
              .when(after & ~F.col("sk_block").eqNullSafe(F.col("_block0")), F.lit("block"))
              .when(F.col("item_fail").isNotNull(), F.col("item_fail"))
              .otherwise(F.lit("accepted")))
    return j.withColumn("status", status).drop("_seq0", "_pick0", "_dest0", "_block0", "item_fail")


def accepted_picks(picks: DataFrame, items: DataFrame) -> DataFrame:
    return validate_picks(picks, items).where(F.col("status") == "accepted")


def container_lines(accepted: DataFrame) -> DataFrame:
    """One line per (container, item request): the first accepted pick appends it with the
    picked quantity; each later one sets its quantity to that pick's requested quantity."""
    order = F.struct("seq", "pick_id")
    first = F.min_by(F.struct("item", "item_name", "requested_product_code", "qty", "picked", "number_of_packages",
                              "item_mrp", "express_checkout"), order)
    agg = accepted.groupBy("container", "item_request").agg(
        first.alias("f"), F.max_by(F.col("qty"), order).alias("_last_qty"), F.count(F.lit(1)).alias("_n"))
    return agg.select(
        "container", "item_request", F.col("f.item").alias("item"), F.col("f.item_name").alias("item_name"),
        F.col("f.requested_product_code").alias("requested_item_code"),
        F.when(F.col("_n") > 1, F.col("_last_qty")).otherwise(F.col("f.picked")).alias("qty"),
        F.col("f.qty").alias("requested_qty"),
        F.when(F.col("f.express_checkout") == "1", F.col("f.picked")).alias("verified_qty"),
        F.col("f.number_of_packages").alias("number_of_packages"), F.col("f.item_mrp").alias("second_check_mrp"))


HEADER_FIELDS = ["session", "availability_status", "destination_type", "destination", "picker", "source_warehouse",
                 "sk_block"]


def container_headers(accepted: DataFrame, lines: DataFrame) -> DataFrame:
    """Header fields of each container from its last accepted pick, with its line count."""
    last = keep_last(accepted.select("container", "seq", "pick_id", "session",
                                     F.col("container_status").alias("availability_status"), "destination_type",
                                     "destination", "picker", "source_warehouse", "sk_block", "picked_at"),
                     ["container"], [F.struct("seq", "pick_id")])
    counts = lines.groupBy("container").agg(F.count(F.lit(1)).alias("lines"))
    return last.join(counts, "container", "left").select(
        "container", *HEADER_FIELDS, F.coalesce("lines", F.lit(0)).alias("lines"), "picked_at")


RELEASED_FIELDS = ["categories_concatenated", "picker", "destination_type", "destination", "destination_name",
                   "source_warehouse", "session", "sk_block"]


def release_containers(headers: DataFrame, cutoff: str) -> DataFrame:
    """Containers whose last accepted pick is before ``cutoff`` (UTC): emptied and reset."""
    done = headers.where(F.col("picked_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return done.select("container", F.lit("Free").alias("availability_status"), F.lit("No").alias("is_adhoc"),
                       F.lit(0).cast("decimal(18,3)").alias("container_weight"),
                       F.col("lines").alias("lines_removed"))


def released_header_table(headers: DataFrame, released: DataFrame) -> DataFrame:
    """The next header version: released containers are free, hold no lines and no weight, are
    not ad hoc, and have the eight fields nulled."""
    for c, kind in (("is_adhoc", "string"), ("container_weight", "decimal(18,3)")):
        if c not in headers.columns:
            headers = headers.withColumn(c, F.lit(None).cast(kind))
    reset = {"availability_status": "Free", "lines": 0, "is_adhoc": "No", "container_weight": 0}
    r = released.select("container", F.lit(True).alias("_rel"))
    j = headers.join(r, "container", "left")
    out = []
    for c in headers.columns:
        if c in RELEASED_FIELDS:
            out.append(F.when(F.col("_rel").isNull(), F.col(c)).alias(c))
        elif c in reset:
            out.append(F.when(F.col("_rel").isNull(), F.col(c)).otherwise(
                F.lit(reset[c]).cast(headers.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def unshipped_item_requests(picks: DataFrame, docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Picked item requests that no delivery-note line carries."""
    notes = docs.where(F.col("doctype") == DN).select(F.col("name").alias("parent"))
    shipped = lines.select("parent", "item_request").where(F.col("item_request").isNotNull()) \
        .join(notes, "parent").select("item_request").distinct()
    subs = submissions(picks)
    first = keep_first(subs.select("item_request", "seq", "pick_id", "destination", "requested_product_code"),
                       ["item_request"], [F.struct("seq", "pick_id")])
    counts = subs.groupBy("item_request").agg(F.count(F.lit(1)).alias("picks"))
    return (first.join(shipped, "item_request", "left_anti").join(counts, "item_request")
            .select("item_request", "destination", "requested_product_code", "picks"))


def pick_fill_rate(picks: DataFrame) -> DataFrame:
    s = submissions(picks)
    agg = s.groupBy("destination", local_date("picked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("picks"), F.sum("qty").cast("decimal(28,3)").alias("requested"),
        F.sum("picked").cast("decimal(28,3)").alias("picked"))
    return agg.withColumn("fill_rate", F.when(F.col("requested") != 0,
                                              F.col("picked").cast("double") / F.col("requested").cast("double")))


def picker_productivity(picks: DataFrame) -> DataFrame:
    s = submissions(picks)
    return s.groupBy("picker", local_date("picked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("picks"), F.countDistinct("container").alias("containers"),
        F.sum("picked").cast("decimal(28,3)").alias("picked"), F.min("picked_at").alias("first_pick"),
        F.max("picked_at").alias("last_pick"))


def recategorize_requests(requests: DataFrame, mapping: DataFrame) -> DataFrame:
    """Open item requests ('Picking Requested', no picklist) whose category changes under a
    last-wins product-to-category mapping (product_code, category, seq)."""
    m = keep_last(mapping.where(F.col("product_code").isNotNull()), ["product_code"], ["seq"]) \
        .select("product_code", F.col("category").alias("new_category"))
    open_ = requests.where((F.col("picking_status") == "Picking Requested") & F.col("picklist_name").isNull())
    j = open_.join(m, "product_code")
    return (j.where(~F.col("tr_category").eqNullSafe(F.col("new_category")))
            .select("name", "product_code", F.col("tr_category").alias("old_category"),
                    F.col("new_category").alias("tr_category")))


def reconcile_requests(requests: DataFrame, order_export: DataFrame, path: list[str] | None = None) -> DataFrame:
    """Item requests (column ``item_request``) that appear in no exported order. Each
    export row holds one order's lines as a JSON map of typed attributes; the requests
    are pulled out of every entry, exploded and removed from the list by an anti join."""
    in_orders = (order_export.select(F.explode(map_attribute("order_lines", path or ["M", "itemRequest"]))
                                     .alias("item_request"))
                 .where(F.col("item_request").isNotNull()).distinct())
    return requests.join(in_orders, "item_request", "left_anti")


# ---------------------------------------------------------------- write jobs

def validate_picks_job(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write every submission's status, and the rejected ones with their reason; accepted
    plus rejected is the number of distinct submissions."""
    v = write_table(validate_picks(t.picks, t.erp_items), f"{out}/validated")
    write_table(v.where(F.col("status") != "accepted").withColumnRenamed("status", "reason"), f"{out}/rejected")
    return v.select("pick_id", "seq", "container", "status")


def container_tables_job(spark: SparkSession, t: Tables, out: str, container_lines_table: DataFrame | None = None):
    """Upsert the lines that accepted picks create or update into the container line table
    (keyed by container and item request) and write the container header table."""
    acc = cut_lineage(accepted_picks(t.picks, t.erp_items))      # read for lines and headers
    lines = write_table(container_lines(acc), f"{out}/new_lines")
    table = lines if container_lines_table is None else upsert(container_lines_table, lines,
                                                                ["container", "item_request"])
    write_table(table, f"{out}/container_lines")
    heads = write_table(container_headers(acc, lines), f"{out}/container_headers")
    return lines, heads


def release_containers_job(spark: SparkSession, t: Tables, out: str, cutoff: str = "2025-03-01 00:00:00"):
    """Release containers: delete their lines, reset the headers (eight fields nulled,
    status Free) and write both tables; returns the released containers."""
    lines, heads = container_tables_job(spark, t, f"{out}/before")
    released = write_table(release_containers(heads, cutoff), f"{out}/released")
    write_table(delete_matching(lines, released, ["container"]), f"{out}/container_lines")
    full = heads.withColumn("categories_concatenated", F.lit(None).cast("string")) \
        .withColumn("destination_name", F.lit(None).cast("string"))
    write_table(released_header_table(full, released), f"{out}/container_headers")
    return released


# ---------------------------------------------------------------- entry points

RELEASE_CUTOFF = "2025-03-01 00:00:00"


def run_validate_picks(spark: SparkSession, root: str) -> DataFrame:
    return validate_picks_job(spark, Tables(spark, root), new_run_dir(spark, "validate_picks"))


def _lines_and_headers(spark: SparkSession, root: str):
    return container_tables_job(spark, Tables(spark, root), new_run_dir(spark, "container_tables"))


def run_container_lines_from_picks(spark: SparkSession, root: str) -> DataFrame:
    return _lines_and_headers(spark, root)[0]


def run_container_headers_from_picks(spark: SparkSession, root: str) -> DataFrame:
    return _lines_and_headers(spark, root)[1].drop("picked_at")


def run_release_containers(spark: SparkSession, root: str) -> DataFrame:
    return release_containers_job(spark, Tables(spark, root), new_run_dir(spark, "release_containers"),
                                  RELEASE_CUTOFF)


def run_unshipped_item_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unshipped_item_requests(t.picks, t.billing_docs, t.billing_lines)


def run_pick_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    return pick_fill_rate(Tables(spark, root).picks)


def run_picker_productivity(spark: SparkSession, root: str) -> DataFrame:
    return picker_productivity(Tables(spark, root).picks)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The reference for pick validation is a literal fold: a recursive walk over each
# container's submissions in seq order, carrying the container's destination and block.

_FOLDED = """
WITH RECURSIVE subs AS (
  SELECT DISTINCT ON (pick_id) * FROM picks ORDER BY pick_id),
chk AS (
  SELECT s.*, CASE WHEN i.has_variants = 1 THEN 'template'
                   WHEN i.item_code IS NULL OR i.variant_of IS DISTINCT FROM s.requested_product_code THEN 'variant_of'
              END AS item_fail,
         row_number() OVER (PARTITION BY s.container ORDER BY s.seq, s.pick_id) AS k
  FROM subs s LEFT JOIN erp_items i ON i.item_code = s.item),
walk AS (
  SELECT c.container, c.k, c.pick_id,
         CASE WHEN c.item_fail IS NOT NULL THEN c.item_fail ELSE 'accepted' END AS status,
         CASE WHEN c.item_fail IS NULL THEN c.destination END AS dest,
         CASE WHEN c.item_fail IS NULL THEN c.sk_block END AS blk
  FROM chk c WHERE c.k = 1
  UNION ALL
  SELECT c.container, c.k, c.pick_id, x.status,
         CASE WHEN x.status = 'accepted' THEN c.destination ELSE w.dest END,
         CASE WHEN x.status = 'accepted' THEN c.sk_block ELSE w.blk END
  FROM walk w JOIN chk c ON c.container = w.container AND c.k = w.k + 1,
  LATERAL (SELECT CASE WHEN w.dest IS NOT NULL AND w.dest IS DISTINCT FROM c.destination THEN 'destination'
                       WHEN w.blk IS NOT NULL AND w.blk IS DISTINCT FROM c.sk_block THEN 'block'
                       WHEN c.item_fail IS NOT NULL THEN c.item_fail ELSE 'accepted' END AS status) x),
validated AS (SELECT s.*, w.status FROM walk w JOIN subs s ON s.pick_id = w.pick_id),
acc AS (SELECT * FROM validated WHERE status = 'accepted'),
lines AS (
  SELECT container, item_request,
         arg_min(item, (seq, pick_id)) AS item, arg_min(item_name, (seq, pick_id)) AS item_name,
         arg_min(requested_product_code, (seq, pick_id)) AS requested_item_code,
         CASE WHEN count(*) > 1 THEN arg_max(qty, (seq, pick_id)) ELSE arg_min(picked, (seq, pick_id)) END AS qty,
         arg_min(qty, (seq, pick_id)) AS requested_qty,
         CASE WHEN arg_min(coalesce(express_checkout, ''), (seq, pick_id)) = '1' THEN arg_min(picked, (seq, pick_id))
         END AS verified_qty,
         arg_min(number_of_packages, (seq, pick_id)) AS number_of_packages,
         arg_min(item_mrp, (seq, pick_id)) AS second_check_mrp
  FROM acc GROUP BY container, item_request),
heads AS (
  SELECT * FROM (SELECT container, session, container_status AS availability_status, destination_type, destination,
                        picker, source_warehouse, sk_block, picked_at,
                        row_number() OVER (PARTITION BY container ORDER BY seq DESC, pick_id DESC) AS rn FROM acc)
  WHERE rn = 1)
"""

VALIDATE_PICKS_SQL = _FOLDED + "SELECT pick_id, seq, container, status FROM validated"

CONTAINER_LINES_FROM_PICKS_SQL = _FOLDED + "SELECT * FROM lines"

CONTAINER_HEADERS_FROM_PICKS_SQL = _FOLDED + """
SELECT h.container, h.session, h.availability_status, h.destination_type, h.destination, h.picker,
       h.source_warehouse, h.sk_block, (SELECT count(*) FROM lines l WHERE l.container = h.container) AS lines
FROM heads h
"""

RELEASE_CONTAINERS_SQL = _FOLDED + """
SELECT h.container, 'Free' AS availability_status, 'No' AS is_adhoc, CAST(0 AS DECIMAL(18,3)) AS container_weight,
       (SELECT count(*) FROM lines l WHERE l.container = h.container) AS lines_removed
FROM heads h WHERE h.picked_at < TIMESTAMP '2025-03-01 00:00:00'
"""

UNSHIPPED_ITEM_REQUESTS_SQL = """
WITH subs AS (SELECT DISTINCT ON (pick_id) * FROM picks ORDER BY pick_id),
shipped AS (SELECT DISTINCT l.item_request FROM billing_lines l JOIN billing_docs d ON d.name = l.parent
            WHERE d.doctype = 'Delivery Note' AND l.item_request IS NOT NULL)
SELECT item_request, arg_min(destination, (seq, pick_id)) AS destination,
       arg_min(requested_product_code, (seq, pick_id)) AS requested_product_code, count(*) AS picks
FROM subs WHERE item_request NOT IN (SELECT item_request FROM shipped)
GROUP BY item_request
"""

PICK_FILL_RATE_SQL = """
WITH subs AS (SELECT DISTINCT ON (pick_id) * FROM picks ORDER BY pick_id)
SELECT destination, CAST(picked_at + INTERVAL 330 MINUTE AS DATE) AS day, count(*) AS picks,
       CAST(sum(qty) AS DECIMAL(28,3)) AS requested, CAST(sum(picked) AS DECIMAL(28,3)) AS picked,
       CASE WHEN sum(qty) <> 0 THEN CAST(sum(picked) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) END AS fill_rate
FROM subs GROUP BY ALL
"""

PICKER_PRODUCTIVITY_SQL = """
WITH subs AS (SELECT DISTINCT ON (pick_id) * FROM picks ORDER BY pick_id)
SELECT picker, CAST(picked_at + INTERVAL 330 MINUTE AS DATE) AS day, count(*) AS picks,
       count(DISTINCT container) AS containers, CAST(sum(picked) AS DECIMAL(28,3)) AS picked,
       min(picked_at) AS first_pick, max(picked_at) AS last_pick
FROM subs GROUP BY ALL
"""

CONTAINER_STATE_SQL = _FOLDED + """
SELECT h.container, h.destination, h.sk_block, h.picker, h.session,
       (SELECT count(*) FROM lines l WHERE l.container = h.container) AS lines,
       (SELECT count(*) FROM validated v WHERE v.container = h.container AND v.status <> 'accepted') AS rejected
FROM heads h
"""
