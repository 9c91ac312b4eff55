"""Catalogue mirroring: derive the products and variants the app should hold from the
source tables, diff them against the app catalogue, apply creates, sparse updates and
moves, back-link ERP items, and build the SKU feeds and the bulk first load.

A variant is a barcode at one MRP, keyed ``barcode-mrp`` (see ``variant_key``); a
product is an alias. Per-key choices (latest row, largest bundle) are aggregates, never
windows, so a product with a very large number of variants stays spread over tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions import category_path, leading_int, order_cap, patch_json, stable_id, variant_key
from kirana.operators import apply_patch, assign_batches, hot_keys, keep_last, running_totals, salted_lookup
from kirana.schemas import BUNDLE_FILE, MONEY
from kirana.session import cut_lineage, new_run_dir
from kirana.sources import Tables, stored_rows, write_table
from kirana.sources.files import read_csv, read_json_envelope, write_csv
from kirana.sources.outbox import request_body, write_outbox


PRODUCT_CREATE_FIELDS = ["name", "description", "erpId", "categories", "brand"]
VARIANT_FIELDS = ["barcode", "bundleQty", "maxQty", "mrp", "pickingCategory", "sellingPrice"]
MIRROR_COLUMNS = ["erpId", "action", "id", "productId", "oldProductId", "changed", "barcode", "mrp",
                  "sellingPrice", "bundleQty", "maxQty", "pickingCategory"]


# ---------------------------------------------------------------- derivation

def derive_products(alias_info: DataFrame) -> DataFrame:
    """Products with both an alias and a name: name and brand as stored, empty description,
    categories from the two category levels."""
    return (alias_info.where(F.col("alias").isNotNull() & F.col("alias_name").isNotNull())
            .select(F.col("alias").alias("erpId"), F.col("alias_name").alias("name"), F.lit("").alias("description"),
                    category_path("cat_2", "cat_3").alias("categories"), F.col("brands").alias("brand")))


def derive_variants(details: DataFrame, stock: DataFrame, alias_info: DataFrame) -> DataFrame:
    """One variant per barcode and MRP with bundle size, order cap and selling price.

    Stock prices and alias demand are aggregated before they are joined, and the
    product-wide bundle size is a per-alias aggregate joined back, taken only after rows
    without an MRP are gone, so an unstocked barcode never sets a product's bundle.
    """
    base = (details.where(F.col("product_code").isNotNull() & F.col("product_identifier").isNotNull())
            .select("product_code", "product_identifier", "picking_category", "spa_bundle").distinct())
    price = (stock.where(F.col("category").isNotNull())
             .groupBy("product_code", "mrp").agg(F.max("selling_price").alias("selling_price")))
    both = F.when(F.col("mx").isNotNull() & F.col("visibility").isNotNull(), F.greatest("mx", "visibility"))
    demand = alias_info.groupBy(F.col("alias").alias("product_identifier")).agg(F.ceil(F.max(both)).alias("demand"))
    # a product with a large share of all barcodes is spread over many tasks
    hot = hot_keys(details, "product_identifier")
    rows = salted_lookup(base.join(price, "product_code", "left").where(F.col("mrp").isNotNull()), demand,
                         "product_identifier", hot=hot)
    bundle = rows.groupBy("product_identifier").agg(F.max("spa_bundle").alias("bundleQty"))
    rows = salted_lookup(rows, bundle, "product_identifier", hot=hot).where(F.col("bundleQty").isNotNull() & (F.col("bundleQty") != 0))
    return rows.select(
        variant_key("product_code", "mrp").alias("erpId"), F.col("product_code").alias("barcode"), "mrp",
        F.col("product_identifier").alias("alias"), "bundleQty",
        order_cap("mrp", "bundleQty", "demand").alias("maxQty"), F.col("picking_category").alias("pickingCategory"),
        F.col("selling_price").alias("sellingPrice")).distinct()


def one_variant_per_key(variants: DataFrame) -> DataFrame:
    """Per erpId the derived row with the greatest picking category (nulls lowest); rows
    tied on it are ordered by alias, bundle, cap and price so the choice is stable."""
    order = F.struct(F.col("pickingCategory").isNotNull(), F.coalesce("pickingCategory", F.lit("")),
                     F.coalesce("alias", F.lit("")), F.coalesce("bundleQty", F.lit(-1)),
                     F.coalesce("maxQty", F.lit(-1)), F.coalesce("sellingPrice", F.lit(-1.0)))
    return keep_last(variants, ["erpId"], [order])


# ---------------------------------------------------------------- targets

def current_products(products: DataFrame) -> DataFrame:
    """The app product per erpId: latest createdAt, ties by greatest id."""
    return keep_last(products.where(F.col("erpId").isNotNull()), ["erpId"], [F.struct("createdAt", "id")])


def current_variants(variants: DataFrame) -> DataFrame:
    """The app variant per erpId: latest updatedAt, ties by greatest id."""
    return keep_last(variants.where(F.col("erpId").isNotNull()), ["erpId"], [F.struct("updatedAt", "id")])


def _changed(pairs: list[tuple[str, Column]]) -> Column:
    """Names of the fields whose test is true, in the given order."""
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in pairs]))


# ---------------------------------------------------------------- product mirror

def mirror_products(source: DataFrame, app_products: DataFrame) -> DataFrame:
    """Creates for source products missing in the app and sparse updates for those whose
    name or brand differ (null brand equals ''); categories are set on create only."""
    tgt = current_products(app_products).select(
        "erpId", "id", F.col("name").alias("t_name"), F.col("brand").alias("t_brand"))
    j = source.join(tgt, "erpId", "left")
    name_d = ~F.col("name").eqNullSafe(F.col("t_name"))
    brand_d = F.coalesce("brand", F.lit("")) != F.coalesce("t_brand", F.lit(""))
    create = F.col("id").isNull()
    changed = F.when(create, F.array(*[F.lit(f) for f in PRODUCT_CREATE_FIELDS])).otherwise(
        _changed([("name", name_d), ("brand", brand_d)]))
    out = j.withColumn("changed", changed).where(F.size("changed") > 0)
    return out.select("erpId", F.when(create, F.lit("create")).otherwise(F.lit("update")).alias("action"),
                      "id", "changed", "name", "brand", "categories")


def apply_product_changes(app_products: DataFrame, changes: DataFrame, created_at: Column) -> DataFrame:
    """Next version of the app product table: creates inserted with id = md5 of
    'product|erpId', updates patched field by field on the chosen row."""
    creates = changes.where(F.col("action") == "create").select(
        stable_id("product", F.col("erpId")).alias("id"), "erpId", "name", F.lit("").alias("description"),
        "brand", "categories", F.lit(None).cast("boolean").alias("showInApp"),
        F.lit(None).cast("boolean").alias("showInAppList"), created_at.alias("createdAt"))
    updates = changes.where(F.col("action") == "update").select("id", "name", "brand", "changed")
    patched = apply_patch(app_products, updates, ["id"], ["name", "brand"])
    return patched.unionByName(creates.select(*app_products.columns))


# ---------------------------------------------------------------- variant mirror

def mirror_variants(source: DataFrame, app_variants: DataFrame, app_products: DataFrame) -> DataFrame:
    """Creates, updates, moves to another product and rejects (unknown product).

    Money is compared after rounding the source to 2 places; nulls equal only nulls.
    ``changed`` names the differing fields alphabetically, with ``productId`` on moves.
    """
    src = one_variant_per_key(source).select(
        "erpId", "alias", "barcode", F.col("mrp").cast("double").cast(MONEY).alias("mrp"),
        F.col("sellingPrice").cast("double").cast(MONEY).alias("sellingPrice"), "bundleQty", "maxQty",
        "pickingCategory")
    parents = current_products(app_products).select(F.col("erpId").alias("alias"), F.col("id").alias("parent"))
    tgt = current_variants(app_variants).select(
        "erpId", "id", F.col("productId").alias("t_productId"), *[F.col(f).alias(f"t_{f}") for f in VARIANT_FIELDS])
    j = salted_lookup(src, parents, "alias", hot=hot_keys(source.select("alias"), "alias")).join(tgt, "erpId", "left")
    diffs = [(f, ~F.col(f).eqNullSafe(F.col(f"t_{f}"))) for f in VARIANT_FIELDS]
    moved = ~F.col("parent").eqNullSafe(F.col("t_productId"))
    action = (F.when(F.col("parent").isNull(), F.lit("reject"))
              .when(F.col("id").isNull(), F.lit("create"))
              .when(moved, F.lit("move")))
    field_diff = _changed(sorted(diffs + [("productId", moved)], key=lambda p: p[0]))
    action = action.when(F.size(field_diff) > 0, F.lit("update"))
    changed = (F.when(F.col("action") == "create", F.array(*[F.lit(f) for f in sorted(VARIANT_FIELDS + ["productId"])]))
               .when(F.col("action") == "reject", F.array().cast("array<string>"))
               .otherwise(field_diff))
    out = j.withColumn("action", action).where(F.col("action").isNotNull()).withColumn("changed", changed)
    return out.select(
        "erpId", "action", "id", F.when(F.col("action") != "reject", F.col("parent")).alias("productId"),
        F.when(F.col("action") == "move", F.col("t_productId")).alias("oldProductId"), "changed",
        *[F.col(f) for f in ["barcode", "mrp", "sellingPrice", "bundleQty", "maxQty", "pickingCategory"]])


def variant_change_counts(changes: DataFrame) -> DataFrame:
    """Rows per action and rows naming each changed field (creates included)."""
    actions = changes.groupBy(F.col("action").alias("name")).agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit("action").alias("kind"), "name", "count")
    fields = changes.select(F.explode(F.array_distinct("changed")).alias("name")).groupBy("name") \
        .agg(F.count(F.lit(1)).alias("count")).select(F.lit("field").alias("kind"), "name", "count")
    return actions.unionByName(fields)


def apply_variant_changes(app_variants: DataFrame, changes: DataFrame, updated_at: Column) -> DataFrame:
    """Next version of the app variant table: creates inserted with id = md5 of
    'variant|erpId'; updates and moves patch the named fields (``productId`` on moves)."""
    creates = changes.where(F.col("action") == "create").select(
        stable_id("variant", F.col("erpId")).alias("id"), "productId", "erpId", "barcode", "mrp", "sellingPrice",
        "bundleQty", "maxQty", "pickingCategory", updated_at.alias("updatedAt"))
    patch = changes.where(F.col("action").isin("update", "move")).select(
        "id", "productId", *VARIANT_FIELDS, "changed")
    patched = apply_patch(app_variants, patch, ["id"], ["productId", *VARIANT_FIELDS])
    return patched.unionByName(creates.select(*app_variants.columns))


# ---------------------------------------------------------------- ERP back-links and exports

def backlink_items(items: DataFrame, app_variants: DataFrame) -> DataFrame:
    """ERP variant items whose stored app ids are missing or stale, with old and new ids."""
    tgt = current_variants(app_variants).select(F.col("erpId").alias("item_code"), F.col("productId").alias("_p"),
                                                F.col("id").alias("_v"))
    j = items.where(F.col("has_variants") == 0).join(tgt, "item_code")
    stale = ~F.col("product_id_sp").eqNullSafe(F.col("_p")) | ~F.col("variant_id_sp").eqNullSafe(F.col("_v"))
    return j.where(stale).select("item_code", F.col("_p").alias("product_id_sp"), F.col("_v").alias("variant_id_sp"),
                                 F.col("product_id_sp").alias("old_product_id_sp"),
                                 F.col("variant_id_sp").alias("old_variant_id_sp"))


def apply_backlinks(items: DataFrame, links: DataFrame) -> DataFrame:
    patch = links.select("item_code", "product_id_sp", "variant_id_sp")
    return apply_patch(items, patch, ["item_code"], ["product_id_sp", "variant_id_sp"], changed=None)


def variant_id_crosswalk(app_variants: DataFrame) -> DataFrame:
    return app_variants.select("erpId", F.col("id").alias("variant_id"), F.col("productId").alias("product_id"))


def variant_key_check(app_variants: DataFrame) -> DataFrame:
    expected = variant_key("barcode", "mrp")
    return (app_variants.withColumn("expected", expected)
            .where(F.col("erpId").isNull() | (F.col("erpId") != F.col("expected")))
            .select("id", "erpId", "expected"))


def duplicate_catalog_keys(app_products: DataFrame) -> DataFrame:
    """App products sharing an erpId: each duplicate row with the id the mirror treats as
    current (latest createdAt, ties by greatest id) and whether it is that row."""
    keyed = app_products.where(F.col("erpId").isNotNull())
    dup = keyed.groupBy("erpId").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    winner = current_products(keyed).select("erpId", F.col("id").alias("current_id"))
    return (keyed.select("erpId", "id", "name", "createdAt").join(dup, "erpId").join(winner, "erpId")
            .withColumn("is_current", F.col("id") == F.col("current_id")))


def orphan_variants(app_variants: DataFrame, app_products: DataFrame) -> DataFrame:
    """App variants whose productId names no app product."""
    return (app_variants.join(app_products.select(F.col("id").alias("productId")), "productId", "left_anti")
            .select("id", "productId", "erpId", "barcode", "mrp"))


# ---------------------------------------------------------------- bulk attribute updates

def set_visibility_flags(app_products: DataFrame) -> DataFrame:
    """Products not yet visible on both flags, with both flags set."""
    off = ~F.coalesce(F.col("showInApp"), F.lit(False)) | ~F.coalesce(F.col("showInAppList"), F.lit(False))
    return app_products.where(off).select("id", "erpId", F.lit(True).alias("showInApp"),
                                          F.lit(True).alias("showInAppList"))


def bundle_changes(app_variants: DataFrame, bundle_file: DataFrame) -> DataFrame:
    """Variants whose bundle quantity in the file (text, read as JavaScript reads an
    integer: leading digits) differs from the stored one. Unreadable values are skipped."""
    f = bundle_file.select("id", leading_int("bundle_qty").alias("bundleQty")).where(F.col("bundleQty").isNotNull())
    return (app_variants.select("id", F.col("bundleQty").alias("old_bundleQty")).join(f, "id")
            .where(F.col("old_bundleQty") != F.col("bundleQty")).select("id", "old_bundleQty", "bundleQty"))


# ---------------------------------------------------------------- SKU feeds

def product_sku_feed(app_products: DataFrame, app_variants: DataFrame) -> DataFrame:
    """One scannable SKU per app product with its variants' distinct barcodes, sorted and
    comma-joined ('' when it has none). Barcodes are de-duplicated by a shuffle before
    the per-product list is built."""
    codes = (app_variants.select(F.col("productId").alias("sku_id"), "barcode").distinct()
             .groupBy("sku_id").agg(F.array_join(F.array_sort(F.collect_list("barcode")), ",").alias("barcodes")))
    return (app_products.select(F.col("id").alias("sku_id"), "name").join(codes, "sku_id", "left")
            .select("sku_id", "name", F.lit(1).alias("threshold"), F.lit("Scanable").alias("sku_type"),
                    F.coalesce("barcodes", F.lit("")).alias("barcodes")))


def variant_sku_feed(app_variants: DataFrame, app_products: DataFrame) -> DataFrame:
    names = app_products.select(F.col("id").alias("productId"), "name")
    return (app_variants.join(names, "productId", "left")
            .select(F.col("id").alias("sku_id"), "name", F.lit(1).alias("threshold"), "barcode", "mrp",
                    F.col("productId").alias("product_id")))


def sku_batches(feed: DataFrame, size: int = 1000) -> DataFrame:
    """The feed in sku_id order cut into request batches of ``size``: one row per batch
    with its JSON body. Ranks come from range-partitioned running totals, and each batch
    holds at most ``size`` rows, so no list grows with the feed."""
    b = assign_batches(feed, ["sku_id"], size, rank="_r")
    item = F.struct(F.col("sku_id"), *[F.col(c) for c in feed.columns if c != "sku_id"])
    agg = b.groupBy("batch").agg(F.count(F.lit(1)).cast("int").alias("rows"), F.min("sku_id").alias("first_sku"),
                                 F.max("sku_id").alias("last_sku"), F.collect_list(F.struct("_r", item.alias("o")))
                                 .alias("_items"))
    body = F.to_json(F.transform(F.array_sort("_items"), lambda x: x["o"]), {"ignoreNullFields": "false"})
    return agg.select("batch", "rows", "first_sku", "last_sku", body.alias("body"))


def resume_page(feed: DataFrame, cursor: str, size: int = 1000) -> DataFrame:
    """The next ``size`` SKUs after ``cursor`` in sku_id order: a top-k, kept per
    partition and merged, with positions from 1."""
    page = feed.where(F.col("sku_id") > F.lit(cursor)).orderBy("sku_id").limit(size)
    return page.select(F.row_number().over(Window.orderBy("sku_id")).cast("int").alias("position"), *feed.columns)


# ---------------------------------------------------------------- bulk first load

def products_to_load(alias_info: DataFrame) -> DataFrame:
    return derive_products(alias_info).withColumn("id", stable_id("product", F.col("erpId")))


def place_variants(variants: DataFrame, products: DataFrame, batch_size: int = 600) -> DataFrame:
    """The product of every variant, orphans, and creation waves and batches.

    Variants of one alias must never share a batch, so wave ``w`` takes the ``w``-th
    variant from the end of every alias group (rank by erpId descending within the alias);
    within a wave rows follow the groups (largest first, ties by alias) and are cut into
    consecutive batches numbered from 1 across all waves. Orphans keep their places.
    Ranks within an alias and within a wave are running totals over range partitions,
    so a very large alias is still ranked by many tasks.
    """
    groups = (variants.groupBy("alias").agg(F.count(F.lit(1)).alias("group_size"))
              .join(products.select(F.col("erpId").alias("alias"), F.col("id").alias("productId")), "alias", "left"))
    v = salted_lookup(variants.select("erpId", "alias"), groups, "alias", "inner")
    v = running_totals(v, by=["alias"], order=[F.col("erpId").desc()], sums={}, position="wave")
    v = running_totals(v, by=["wave"], order=[F.col("group_size").desc(), F.col("alias")], sums={}, position="slot",
                       count="wave_rows")
    v = v.withColumn("wave_batches", F.ceil(F.col("wave_rows") / F.lit(batch_size)))
    waves = v.groupBy("wave").agg(F.max("wave_batches").alias("wave_batches"))
    offsets = running_totals(waves, by=[], order=["wave"], sums={"wave_batches": "_upto"}, position=None)
    offsets = offsets.select("wave", (F.col("_upto") - F.col("wave_batches")).alias("_first"))
    v = v.join(offsets, "wave")
    batch = F.col("_first") + F.floor((F.col("slot") - 1) / F.lit(batch_size)) + 1
    return v.select("erpId", "alias", "productId",
                    F.when(F.col("productId").isNull(), F.lit("orphan")).otherwise(F.lit("ok")).alias("status"),
                    F.col("wave").cast("int").alias("wave"), batch.cast("int").alias("batch"))


PRODUCT_LOAD = T.StructType([T.StructField("name", T.StringType()), T.StructField("erpId", T.StringType()),
                             T.StructField("categories", T.ArrayType(T.StringType())),
                             T.StructField("brand", T.StringType())])


def load_products_from_envelope(spark: SparkSession, path: str) -> DataFrame:
    """Products of a bulk load given as JSON envelopes (``{"data": [...]}``, one document per
    file): each gets the stable id of its erpId; a repeated erpId is a duplicate after its
    first occurrence (file name, then position), and products without an erpId or name
    are rejected."""
    rows = read_json_envelope(spark, path, PRODUCT_LOAD, with_position=True)
    order = F.struct("_file", "_pos")
    first = rows.where(F.col("erpId").isNotNull()).groupBy("erpId").agg(F.min(order).alias("_first"))
    j = rows.join(first, "erpId", "left")
    status = (F.when(F.col("erpId").isNull() | F.col("name").isNull(), F.lit("missing_field"))
              .when(F.struct("_file", "_pos") != F.col("_first"), F.lit("duplicate"))
              .otherwise(F.lit("ok")))
    return j.select("erpId", F.when(status == "ok", stable_id("product", F.col("erpId"))).alias("productId"), "name",
                    "brand", "categories", status.alias("status"))


# ---------------------------------------------------------------- whole runs

def sync_totals(pchg: DataFrame, vchg: DataFrame, links: DataFrame) -> DataFrame:
    p = pchg.groupBy("action").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("app_products").alias("target"), "action", "count")
    v = vchg.groupBy("action").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("app_variants").alias("target"), "action", "count")
    b = links.agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 0).select(
        F.lit("erp_items").alias("target"), F.lit("backlink").alias("action"), "count")
    return p.unionByName(v).unionByName(b)


def catalog_sync(spark: SparkSession, root: str, out: str, run_ts: str = "2025-04-01 00:00:00") -> DataFrame:
    """Whole catalogue mirror run writing new table versions under ``out``.

    Writes the new app product and variant tables, the updated ERP item table, the
    change sets, the rejects and the control totals, each to its own folder. Running it
    again on its own output finds nothing to change.
    """
    t = Tables(spark, root)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    pchg = write_table(mirror_products(derive_products(t.alias_info), t.app_products), f"{out}/changes/app_products")
    products = write_table(apply_product_changes(t.app_products, pchg, ts), f"{out}/app_products")
    source = cut_lineage(derive_variants(t.product_details, t.stock_warehouse, t.alias_info))
    vchg = write_table(mirror_variants(source, t.app_variants, products), f"{out}/changes/app_variants")
    write_table(vchg.where(F.col("action") == "reject").withColumn("reason", F.lit("unknown_product")), f"{out}/rejects/app_variants")
    new_variants = write_table(apply_variant_changes(t.app_variants, vchg, ts), f"{out}/app_variants")
    links = backlink_items(t.erp_items, new_variants)
    links.write.mode("errorifexists").parquet(f"{out}/changes/erp_items")
    links = spark.read.parquet(f"{out}/changes/erp_items")
    apply_backlinks(t.erp_items, links).write.mode("errorifexists").parquet(f"{out}/erp_items")
    sync_totals(pchg, vchg, links).write.mode("errorifexists").parquet(f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


def mirror_until_converged(alias_info: DataFrame, details: DataFrame, stock: DataFrame, app_products: DataFrame,
                           app_variants: DataFrame, run_ts: str = "2025-04-01 00:00:00",
                           max_rounds: int = 10) -> DataFrame:
    """Repeat mirror-and-apply rounds until a round changes nothing; one row of change
    counts per round.

    The derived sources are the same in every round and are materialised once; each
    round's change sets and table versions are checkpointed, so counting them does not
    recompute the round and the plan does not grow from round to round.
    """
    spark = alias_info.sparkSession
    ts = F.lit(run_ts).cast("timestamp_ntz")
    src_products = cut_lineage(derive_products(alias_info))
    src_variants = cut_lineage(derive_variants(details, stock, alias_info))
    products, variants, rows = app_products, app_variants, []
    for n in range(1, max_rounds + 1):
        pchg = cut_lineage(mirror_products(src_products, products))
        products = cut_lineage(apply_product_changes(products, pchg, ts))
        vchg = cut_lineage(mirror_variants(src_variants, variants, products))
        counts = {r["action"]: r["count"] for r in
                  vchg.groupBy("action").agg(F.count(F.lit(1)).alias("count")).collect()}
        row = (n, pchg.count(), counts.get("create", 0), counts.get("update", 0), counts.get("move", 0),
               counts.get("reject", 0))
        rows.append(row)
        if sum(row[1:5]) == 0:
            break
        variants = cut_lineage(apply_variant_changes(variants, vchg, ts))
    else:
        raise RuntimeError(f"the catalogue still changes after {max_rounds} rounds")
    return spark.createDataFrame(rows, "round int, product_changes bigint, variant_creates bigint, "
                                       "variant_updates bigint, variant_moves bigint, rejects bigint")


# ---------------------------------------------------------------- write jobs

RUN_TS = "2025-04-01 00:00:00"


def mirror_products_job(spark: SparkSession, t: Tables, out: str, run_ts: str = RUN_TS) -> DataFrame:
    """Write the product change set and the next app product table (creates upserted,
    sparse patches applied); returns the change set as written."""
    chg = write_table(mirror_products(derive_products(t.alias_info), t.app_products), f"{out}/changes")
    write_table(apply_product_changes(t.app_products, chg, F.lit(run_ts).cast("timestamp_ntz")), f"{out}/app_products")
    updates = chg.where(F.col("action") == "update").withColumn("body", patch_json("changed", ["name", "brand"]))
    write_outbox(updates.select(F.col("id").alias("request"), "body"), f"{out}/patch_requests", "request", "body")
    return chg


def mirror_variants_job(spark: SparkSession, t: Tables, out: str, run_ts: str = RUN_TS) -> DataFrame:
    """Write the variant change set, the rejects (reason unknown_product) and the next app
    variant table with creates, patches and moves applied; returns the change set."""
    src = cut_lineage(derive_variants(t.product_details, t.stock_warehouse, t.alias_info))
    chg = write_table(mirror_variants(src, t.app_variants, t.app_products), f"{out}/changes")
    write_table(chg.where(F.col("action") == "reject").select("erpId", F.lit("unknown_product").alias("reason")),
                f"{out}/rejects")
    patches = chg.where(F.col("action").isin("update", "move")).withColumn(
        "body", patch_json("changed", sorted(VARIANT_FIELDS + ["productId"])))
    write_outbox(patches.select(F.col("id").alias("request"), "body"), f"{out}/patch_requests", "request", "body")
    write_table(apply_variant_changes(t.app_variants, chg, F.lit(run_ts).cast("timestamp_ntz")), f"{out}/app_variants")
    return chg


def backlink_items_job(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the stale back-links and the next item table with the new ids applied."""
    links = write_table(backlink_items(t.erp_items, t.app_variants), f"{out}/changes")
    write_table(apply_backlinks(t.erp_items, links), f"{out}/erp_items")
    return links


def variant_id_crosswalk_job(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Export the crosswalk as one CSV folder with a header row."""
    walk = variant_id_crosswalk(t.app_variants)
    write_csv(walk, f"{out}/crosswalk")
    return walk


def set_visibility_flags_job(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the products being switched on and the next app product table."""
    flags = write_table(set_visibility_flags(t.app_products), f"{out}/changes")
    write_table(apply_patch(t.app_products, flags, ["id"], ["showInApp", "showInAppList"], changed=None),
                f"{out}/app_products")
    return flags


def bundle_qty_job(spark: SparkSession, app_variants: DataFrame, bundle_path: str, out: str) -> DataFrame:
    """Read a headed bundle file by column name, write the changed bundle sizes and the next
    app variant table with only ``bundleQty`` patched."""
    chg = write_table(bundle_changes(app_variants, read_csv(spark, bundle_path, BUNDLE_FILE, by="name")),
                      f"{out}/changes")
    write_table(apply_patch(app_variants, chg.select("id", "bundleQty"), ["id"], ["bundleQty"], changed=None),
                f"{out}/app_variants")
    return chg


SKU_FIELDS = ["sku_id", "name", "threshold", "sku_type", "barcodes"]


def sku_outbox_job(spark: SparkSession, t: Tables, outbox: str, size: int = 1000) -> DataFrame:
    """Add the product SKUs that differ from what the outbox holds of them last, in batches of ``size``
    with one JSON body each, numbered on from the last batch there. New and changed SKUs go out
    with the next run, also those that changed back, and a run that was stopped halfway is completed.
    Returns this run's batches."""
    feed = product_sku_feed(t.app_products, t.app_variants)
    sent = stored_rows(spark, outbox, "batch bigint, body string")
    last = sent.agg(F.max("batch")).first()[0] or 0
    items = keep_last(sent.select("batch", F.inline(F.from_json("body", T.ArrayType(feed.schema)))), ["sku_id"], ["batch"]).drop("batch")
    same = reduce(and_, [feed[c].eqNullSafe(items[c]) for c in feed.columns])
    batches = sku_batches(feed.join(items, same, "left_anti"), size).withColumn("batch", F.col("batch") + last)
    return write_table(batches, outbox, "append").where(F.col("batch") > last)


def product_sku_feed_job(spark: SparkSession, t: Tables, outbox: str) -> DataFrame:
    sku_outbox_job(spark, t, outbox)
    return product_sku_feed(t.app_products, t.app_variants)


def changed_skus(records: DataFrame, accepted: DataFrame, key: str = "sku_code") -> DataFrame:
    """The records that the receiver doesn't hold as they are: ``new`` ones, and ``changed`` ones with the names
    of the fields that differ from the record it accepted last. ``accepted`` holds the records accepted so far
    with the number of their ``run``."""
    fields = [c for c in records.columns if c != key]
    last = keep_last(accepted.select(key, "run", F.struct(*fields).alias("_last")), [key], ["run"]).drop("run")
    both = records.join(last.withColumn("_known", F.lit(True)), key, "left")
    changed = _changed([(c, F.col("_known") & ~F.col(c).eqNullSafe(F.col(f"_last.{c}"))) for c in fields])
    return (both.withColumn("changed", changed).where(F.col("_known").isNull() | (F.size("changed") > 0))
            .select(key, F.when(F.col("_known"), "changed").otherwise("new").alias("action"), *fields, "changed"))


def send_changed_skus(records: DataFrame, accepted: DataFrame, outbox: str) -> DataFrame:
    """Write a JSON request for each record that the receiver lacks to the outbox; returns these records."""
    changes = cut_lineage(changed_skus(records, accepted))
    write_outbox(request_body(changes, records.columns), outbox, "sku_code")
    return changes


def variant_sku_feed_job(spark: SparkSession, t: Tables, outbox: str) -> DataFrame:
    """Write one JSON request body per variant SKU into the outbox (skipping SKUs already
    sent); returns the feed."""
    feed = variant_sku_feed(t.app_variants, t.app_products)
    write_outbox(request_body(feed, feed.columns), outbox, "sku_id")
    return feed


def load_catalog_job(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the products with their assigned ids, the variants with wave and batch, and
    the orphans as rejects; returns every variant's placement as written."""
    variants = cut_lineage(one_variant_per_key(derive_variants(t.product_details, t.stock_warehouse, t.alias_info)))
    products = write_table(products_to_load(t.alias_info), f"{out}/products")
    placed = write_table(place_variants(variants, products), f"{out}/placements")
    ok = placed.where(F.col("status") == "ok").select("erpId", "productId", "wave", "batch")
    write_table(variants.join(ok, "erpId").withColumn("id", stable_id("variant", F.col("erpId"))), f"{out}/variants")
    write_table(placed.where(F.col("status") == "orphan").select("erpId", "alias", F.lit("orphan").alias("reason")),
                f"{out}/rejects")
    return placed


# ---------------------------------------------------------------- entry points

def run_duplicate_catalog_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_catalog_keys(Tables(spark, root).app_products)


def run_orphan_variants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_variants(t.app_variants, t.app_products)


def run_derive_products(spark: SparkSession, root: str) -> DataFrame:
    return derive_products(Tables(spark, root).alias_info)


def run_derive_variants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return derive_variants(t.product_details, t.stock_warehouse, t.alias_info)


def run_mirror_products(spark: SparkSession, root: str) -> DataFrame:
    return mirror_products_job(spark, Tables(spark, root), new_run_dir(spark, "mirror_products"))


def run_mirror_variants(spark: SparkSession, root: str) -> DataFrame:
    return mirror_variants_job(spark, Tables(spark, root), new_run_dir(spark, "mirror_variants"))


def run_variant_change_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    source = cut_lineage(derive_variants(t.product_details, t.stock_warehouse, t.alias_info))
    return variant_change_counts(mirror_variants(source, t.app_variants, t.app_products))


def run_backlink_items(spark: SparkSession, root: str) -> DataFrame:
    return backlink_items_job(spark, Tables(spark, root), new_run_dir(spark, "backlink_items"))


def run_variant_id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return variant_id_crosswalk_job(spark, Tables(spark, root), new_run_dir(spark, "variant_id_crosswalk"))


def run_variant_key_check(spark: SparkSession, root: str) -> DataFrame:
    return variant_key_check(Tables(spark, root).app_variants)


def run_set_visibility_flags(spark: SparkSession, root: str) -> DataFrame:
    return set_visibility_flags_job(spark, Tables(spark, root), new_run_dir(spark, "set_visibility_flags"))


def run_product_sku_feed(spark: SparkSession, root: str) -> DataFrame:
    return product_sku_feed_job(spark, Tables(spark, root), new_run_dir(spark, "product_sku_outbox"))


def run_variant_sku_feed(spark: SparkSession, root: str) -> DataFrame:
    return variant_sku_feed_job(spark, Tables(spark, root), new_run_dir(spark, "variant_sku_outbox"))


def run_sku_outbox_batches(spark: SparkSession, root: str) -> DataFrame:
    return sku_outbox_job(spark, Tables(spark, root), new_run_dir(spark, "sku_outbox"))


def run_variant_sku_feed_resume(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resume_page(variant_sku_feed(t.app_variants, t.app_products), "02000000-0020", 1000)


def run_load_catalog(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog_job(spark, Tables(spark, root), new_run_dir(spark, "load_catalog"))


def run_catalog_sync(spark: SparkSession, root: str) -> DataFrame:
    return catalog_sync(spark, root, new_run_dir(spark, "catalog_sync"))


def run_catalog_mirror_until_converged(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mirror_until_converged(t.alias_info, t.product_details, t.stock_warehouse, t.app_products, t.app_variants)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DERIVE_PRODUCTS_SQL = """
SELECT alias AS erpId, alias_name AS name, '' AS description,
       CASE WHEN cat_2 IS NULL THEN []::VARCHAR[] WHEN cat_3 IS NULL THEN [cat_2] ELSE [cat_2, cat_3] END AS categories,
       brands AS brand
FROM alias_info WHERE alias IS NOT NULL AND alias_name IS NOT NULL
"""

_DERIVED_VARIANTS = r"""
base AS (SELECT DISTINCT product_code, product_identifier, picking_category, spa_bundle FROM product_details
         WHERE product_code IS NOT NULL AND product_identifier IS NOT NULL),
price AS (SELECT product_code, mrp, max(selling_price) AS sp FROM stock_warehouse WHERE category IS NOT NULL
          GROUP BY product_code, mrp),
demand AS (SELECT alias, ceil(max(CASE WHEN mx IS NOT NULL AND visibility IS NOT NULL THEN greatest(mx, visibility) END))
             AS demand FROM alias_info GROUP BY alias),
r1 AS (SELECT b.*, p.mrp, p.sp, d.demand FROM base b LEFT JOIN price p ON p.product_code = b.product_code
       LEFT JOIN demand d ON d.alias = b.product_identifier WHERE p.mrp IS NOT NULL),
r2 AS (SELECT *, max(spa_bundle) OVER (PARTITION BY product_identifier) AS bq FROM r1),
dv AS (
  SELECT DISTINCT product_code || '-' || regexp_replace(CAST(CAST(mrp AS DECIMAL(18,2)) AS VARCHAR), '\.?0+$', '') AS erpId,
         product_code AS barcode, mrp, product_identifier AS alias, bq AS bundleQty,
         CAST(greatest(bq * CASE WHEN mrp > 350 THEN 1 ELSE 3 END,
                       floor(coalesce(CAST(demand AS DOUBLE), 0) / CAST(bq AS DOUBLE) * CAST(bq AS DOUBLE))) AS BIGINT)
           AS maxQty,
         picking_category AS pickingCategory, sp AS sellingPrice
  FROM r2 WHERE bq IS NOT NULL AND bq <> 0)
"""

DERIVE_VARIANTS_SQL = "WITH " + _DERIVED_VARIANTS + "SELECT * FROM dv"

_CURRENT = """
cur_products AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY erpId ORDER BY createdAt DESC, id DESC) AS rn
                                FROM app_products WHERE erpId IS NOT NULL) WHERE rn = 1),
cur_variants AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY erpId ORDER BY updatedAt DESC, id DESC) AS rn
                                FROM app_variants WHERE erpId IS NOT NULL) WHERE rn = 1)
"""

MIRROR_PRODUCTS_SQL = "WITH src AS (" + DERIVE_PRODUCTS_SQL + ")," + _CURRENT + """
SELECT s.erpId, CASE WHEN t.id IS NULL THEN 'create' ELSE 'update' END AS action, t.id,
       CASE WHEN t.id IS NULL THEN ['name', 'description', 'erpId', 'categories', 'brand']
            ELSE list_filter([CASE WHEN s.name IS DISTINCT FROM t.name THEN 'name' END,
                              CASE WHEN coalesce(s.brand, '') <> coalesce(t.brand, '') THEN 'brand' END],
                             lambda x: x IS NOT NULL) END AS changed,
       s.name, s.brand, s.categories
FROM src s LEFT JOIN cur_products t ON t.erpId = s.erpId
WHERE t.id IS NULL OR s.name IS DISTINCT FROM t.name OR coalesce(s.brand, '') <> coalesce(t.brand, '')
"""

_MIRRORED_VARIANTS = "WITH " + _DERIVED_VARIANTS + "," + _CURRENT + """,
src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY erpId ORDER BY pickingCategory IS NOT NULL DESC,
          coalesce(pickingCategory, '') DESC, coalesce(alias, '') DESC, coalesce(bundleQty, -1) DESC,
          coalesce(maxQty, -1) DESC, coalesce(sellingPrice, -1.0) DESC) AS rn FROM dv) WHERE rn = 1),
j AS (
  SELECT s.erpId, s.barcode, CAST(s.mrp AS DECIMAL(18,2)) AS mrp, CAST(s.sellingPrice AS DECIMAL(18,2)) AS sellingPrice,
         s.bundleQty, s.maxQty, s.pickingCategory, p.id AS parent, t.id, t.productId AS t_pid,
         t.barcode AS t_barcode, t.mrp AS t_mrp, t.sellingPrice AS t_sp, t.bundleQty AS t_bq, t.maxQty AS t_mq,
         t.pickingCategory AS t_pc
  FROM src s LEFT JOIN cur_products p ON p.erpId = s.alias LEFT JOIN cur_variants t ON t.erpId = s.erpId),
d AS (
  SELECT *, list_filter([
      CASE WHEN barcode IS DISTINCT FROM t_barcode THEN 'barcode' END,
      CASE WHEN bundleQty IS DISTINCT FROM t_bq THEN 'bundleQty' END,
      CASE WHEN maxQty IS DISTINCT FROM t_mq THEN 'maxQty' END,
      CASE WHEN mrp IS DISTINCT FROM t_mrp THEN 'mrp' END,
      CASE WHEN pickingCategory IS DISTINCT FROM t_pc THEN 'pickingCategory' END,
      CASE WHEN parent IS DISTINCT FROM t_pid THEN 'productId' END,
      CASE WHEN sellingPrice IS DISTINCT FROM t_sp THEN 'sellingPrice' END], lambda x: x IS NOT NULL) AS diffs
  FROM j),
a AS (
  SELECT *, CASE WHEN parent IS NULL THEN 'reject' WHEN id IS NULL THEN 'create'
                 WHEN parent IS DISTINCT FROM t_pid THEN 'move' WHEN len(diffs) > 0 THEN 'update' END AS action
  FROM d),
mv AS (
  SELECT erpId, action, id, CASE WHEN action <> 'reject' THEN parent END AS productId,
         CASE WHEN action = 'move' THEN t_pid END AS oldProductId,
         CASE WHEN action = 'create' THEN ['barcode', 'bundleQty', 'maxQty', 'mrp', 'pickingCategory', 'productId',
                                           'sellingPrice']
              WHEN action = 'reject' THEN []::VARCHAR[] ELSE diffs END AS changed,
         barcode, mrp, sellingPrice, bundleQty, maxQty, pickingCategory
  FROM a WHERE action IS NOT NULL)
"""

MIRROR_VARIANTS_SQL = _MIRRORED_VARIANTS + "SELECT * FROM mv"

VARIANT_CHANGE_COUNTS_SQL = _MIRRORED_VARIANTS + """
SELECT 'action' AS kind, action AS name, count(*) AS count FROM mv GROUP BY action
UNION ALL
SELECT 'field', f, count(*) FROM (SELECT unnest(list_distinct(changed)) AS f FROM mv) GROUP BY f
"""

BACKLINK_ITEMS_SQL = "WITH " + _CURRENT + """
SELECT i.item_code, v.productId AS product_id_sp, v.id AS variant_id_sp, i.product_id_sp AS old_product_id_sp,
       i.variant_id_sp AS old_variant_id_sp
FROM erp_items i JOIN cur_variants v ON v.erpId = i.item_code
WHERE i.has_variants = 0
  AND (i.product_id_sp IS DISTINCT FROM v.productId OR i.variant_id_sp IS DISTINCT FROM v.id)
"""

VARIANT_ID_CROSSWALK_SQL = "SELECT erpId, id AS variant_id, productId AS product_id FROM app_variants"

VARIANT_KEY_CHECK_SQL = r"""
SELECT id, erpId, expected FROM (
  SELECT id, erpId, barcode || '-' || regexp_replace(CAST(mrp AS VARCHAR), '\.?0+$', '') AS expected
  FROM app_variants)
WHERE erpId IS NULL OR erpId <> expected OR expected IS NULL
"""

SET_VISIBILITY_FLAGS_SQL = """
SELECT id, erpId, true AS showInApp, true AS showInAppList FROM app_products
WHERE NOT coalesce(showInApp, false) OR NOT coalesce(showInAppList, false)
"""

PRODUCT_SKU_FEED_SQL = """
SELECT p.id AS sku_id, p.name, 1 AS threshold, 'Scanable' AS sku_type, coalesce(b.codes, '') AS barcodes
FROM app_products p
LEFT JOIN (SELECT productId, string_agg(barcode, ',' ORDER BY barcode) AS codes
           FROM (SELECT DISTINCT productId, barcode FROM app_variants WHERE barcode IS NOT NULL) GROUP BY productId) b
  ON b.productId = p.id
"""

VARIANT_SKU_FEED_SQL = """
SELECT v.id AS sku_id, p.name, 1 AS threshold, v.barcode, v.mrp, v.productId AS product_id
FROM app_variants v LEFT JOIN app_products p ON p.id = v.productId
"""

VARIANT_SKU_FEED_RESUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sku_id) AS INTEGER) AS position, * FROM (
""" + VARIANT_SKU_FEED_SQL + """
) WHERE sku_id > '02000000-0020' ORDER BY sku_id LIMIT 1000
"""

LOAD_CATALOG_SQL = "WITH " + _DERIVED_VARIANTS + """,
products AS (SELECT alias AS erpId, md5('product|' || alias) AS productId FROM alias_info
             WHERE alias IS NOT NULL AND alias_name IS NOT NULL),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY erpId ORDER BY pickingCategory IS NOT NULL DESC,
          coalesce(pickingCategory, '') DESC, coalesce(alias, '') DESC, coalesce(bundleQty, -1) DESC,
          coalesce(maxQty, -1) DESC, coalesce(sellingPrice, -1.0) DESC) AS rn FROM dv) WHERE rn = 1),
v2 AS (SELECT v.erpId, v.alias, p.productId, count(*) OVER (PARTITION BY v.alias) AS gs,
              row_number() OVER (PARTITION BY v.alias ORDER BY v.erpId DESC) AS wave
       FROM v LEFT JOIN products p ON p.erpId = v.alias),
v3 AS (SELECT *, row_number() OVER (PARTITION BY wave ORDER BY gs DESC, alias) AS slot,
              count(*) OVER (PARTITION BY wave) AS wr FROM v2),
wb AS (SELECT wave, CAST(ceil(max(wr) / 600.0) AS BIGINT) AS nb FROM v3 GROUP BY wave),
wo AS (SELECT wave, coalesce(sum(nb) OVER (ORDER BY wave ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS f
       FROM wb)
SELECT erpId, alias, productId, CASE WHEN productId IS NULL THEN 'orphan' ELSE 'ok' END AS status,
       CAST(wave AS INTEGER) AS wave, CAST(f + (slot - 1) // 600 + 1 AS INTEGER) AS batch
FROM v3 JOIN wo USING (wave)
"""

DUPLICATE_CATALOG_KEYS_SQL = """
WITH k AS (SELECT * FROM app_products WHERE erpId IS NOT NULL),
d AS (SELECT erpId, count(*) AS copies FROM k GROUP BY erpId HAVING count(*) > 1),
w AS (SELECT erpId, arg_max(id, (createdAt, id)) AS current_id FROM k GROUP BY erpId)
SELECT k.erpId, k.id, k.name, k.createdAt, d.copies, w.current_id, k.id = w.current_id AS is_current
FROM k JOIN d USING (erpId) JOIN w USING (erpId)
"""

ORPHAN_VARIANTS_SQL = """
SELECT id, productId, erpId, barcode, mrp FROM app_variants v
WHERE NOT EXISTS (SELECT 1 FROM app_products p WHERE p.id = v.productId)
"""
