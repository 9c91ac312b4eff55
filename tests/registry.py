"""Queries paired with their reference SQL, for comparison on the test tables."""

from kirana.plans import analytics, billing, catalog, exchange, follow_up, picking, replenishment, stores
from kirana.streaming import jobs as streams

WITH_SQL = {
    "duplicate_catalog_keys": (catalog.run_duplicate_catalog_keys, catalog.DUPLICATE_CATALOG_KEYS_SQL),
    "orphan_variants": (catalog.run_orphan_variants, catalog.ORPHAN_VARIANTS_SQL),
    "audit_invoice_prices": (billing.run_audit_invoice_prices, billing.AUDIT_INVOICE_PRICES_SQL),
    "audit_credit_note_prices": (billing.run_audit_credit_note_prices, billing.AUDIT_CREDIT_NOTE_PRICES_SQL),
    "correct_invoices": (billing.run_correct_invoices, billing.CORRECT_INVOICES_SQL),
    "correct_credit_notes": (billing.run_correct_credit_notes, billing.CORRECT_CREDIT_NOTES_SQL),
    "price_correction_summary": (billing.run_price_correction_summary, billing.PRICE_CORRECTION_SUMMARY_SQL),
    "excess_billed_by_customer": (billing.run_excess_billed_by_customer, billing.EXCESS_BILLED_BY_CUSTOMER_SQL),
    "correction_progress": (billing.run_correction_progress, billing.CORRECTION_PROGRESS_SQL),
    "price_correction_run": (billing.run_price_correction_run, billing.PRICE_CORRECTION_RUN_SQL),
    "reprice_delivery_notes": (billing.run_reprice_delivery_notes, billing.REPRICE_DELIVERY_NOTES_SQL),
    "delivery_note_reprice_totals": (billing.run_delivery_note_reprice_totals,
                                     billing.DELIVERY_NOTE_REPRICE_TOTALS_SQL),
    "recompute_retail_totals": (billing.run_recompute_retail_totals, billing.RECOMPUTE_RETAIL_TOTALS_SQL),
    "tcs_reversal_notes": (billing.run_tcs_reversal_notes, billing.TCS_REVERSAL_NOTES_SQL),
    "header_total_mismatch": (billing.run_header_total_mismatch, billing.HEADER_TOTAL_MISMATCH_SQL),
    "unbilled_delivery_notes": (billing.run_unbilled_delivery_notes, billing.UNBILLED_DELIVERY_NOTES_SQL),
    "delivery_invoice_qty_mismatch": (billing.run_delivery_invoice_qty_mismatch,
                                      billing.DELIVERY_INVOICE_QTY_MISMATCH_SQL),
    "delivery_to_invoice_lag": (billing.run_delivery_to_invoice_lag, billing.DELIVERY_TO_INVOICE_LAG_SQL),
    "documents_in_local_window": (billing.run_documents_in_local_window, billing.DOCUMENTS_IN_LOCAL_WINDOW_SQL),
    "return_rate_by_item": (analytics.run_return_rate_by_item, analytics.RETURN_RATE_BY_ITEM_SQL),
    "customer_monthly_billing": (analytics.run_customer_monthly_billing, analytics.CUSTOMER_MONTHLY_BILLING_SQL),
    "top_items_by_revenue": (analytics.run_top_items_by_revenue, analytics.TOP_ITEMS_BY_REVENUE_SQL),
    "item_price_error_rate": (analytics.run_item_price_error_rate, analytics.ITEM_PRICE_ERROR_RATE_SQL),
    "gst_collected_by_rate": (analytics.run_gst_collected_by_rate, analytics.GST_COLLECTED_BY_RATE_SQL),
    "derive_products": (catalog.run_derive_products, catalog.DERIVE_PRODUCTS_SQL),
    "derive_variants": (catalog.run_derive_variants, catalog.DERIVE_VARIANTS_SQL),
    "mirror_products": (catalog.run_mirror_products, catalog.MIRROR_PRODUCTS_SQL),
    "mirror_variants": (catalog.run_mirror_variants, catalog.MIRROR_VARIANTS_SQL),
    "variant_change_counts": (catalog.run_variant_change_counts, catalog.VARIANT_CHANGE_COUNTS_SQL),
    "backlink_items": (catalog.run_backlink_items, catalog.BACKLINK_ITEMS_SQL),
    "variant_id_crosswalk": (catalog.run_variant_id_crosswalk, catalog.VARIANT_ID_CROSSWALK_SQL),
    "variant_key_check": (catalog.run_variant_key_check, catalog.VARIANT_KEY_CHECK_SQL),
    "set_visibility_flags": (catalog.run_set_visibility_flags, catalog.SET_VISIBILITY_FLAGS_SQL),
    "product_sku_feed": (catalog.run_product_sku_feed, catalog.PRODUCT_SKU_FEED_SQL),
    "variant_sku_feed": (catalog.run_variant_sku_feed, catalog.VARIANT_SKU_FEED_SQL),
    "variant_sku_feed_resume": (catalog.run_variant_sku_feed_resume, catalog.VARIANT_SKU_FEED_RESUME_SQL),
    "load_catalog": (catalog.run_load_catalog, catalog.LOAD_CATALOG_SQL),
    "validate_picks": (picking.run_validate_picks, picking.VALIDATE_PICKS_SQL),
    "container_lines_from_picks": (picking.run_container_lines_from_picks, picking.CONTAINER_LINES_FROM_PICKS_SQL),
    "container_headers_from_picks": (picking.run_container_headers_from_picks,
                                     picking.CONTAINER_HEADERS_FROM_PICKS_SQL),
    "release_containers": (picking.run_release_containers, picking.RELEASE_CONTAINERS_SQL),
    "unshipped_item_requests": (picking.run_unshipped_item_requests, picking.UNSHIPPED_ITEM_REQUESTS_SQL),
    "pick_fill_rate": (picking.run_pick_fill_rate, picking.PICK_FILL_RATE_SQL),
    "picker_productivity": (picking.run_picker_productivity, picking.PICKER_PRODUCTIVITY_SQL),
    "build_users": (stores.run_build_users, stores.BUILD_USERS_SQL),
    "store_staff_directory": (stores.run_store_staff_directory, stores.STORE_STAFF_DIRECTORY_SQL),
    "replicate_tables": (exchange.run_replicate_tables, exchange.REPLICATE_TABLES_SQL),
    "kv_export_round_trip": (exchange.run_kv_export_round_trip, exchange.KV_EXPORT_ROUND_TRIP_SQL),
    "picks_stream_dedup": (streams.run_picks_stream_dedup, streams.PICKS_STREAM_DEDUP_SQL),
    "picks_hourly_throughput_stream": (streams.run_picks_hourly_throughput_stream,
                                       streams.PICKS_HOURLY_THROUGHPUT_STREAM_SQL),
    "container_state_stream": (streams.run_container_state_stream, picking.CONTAINER_STATE_SQL),
    "streaming_price_audit": (streams.run_streaming_price_audit, streams.STREAMING_PRICE_AUDIT_SQL),
    "request_fulfilment_by_store": (follow_up.run_request_fulfilment_by_store, follow_up.REQUEST_FULFILMENT_BY_STORE_SQL),
    "trace_returns_to_invoices": (follow_up.run_trace_returns_to_invoices, follow_up.TRACE_RETURNS_TO_INVOICES_SQL),
    "stock_cover_days": (follow_up.run_stock_cover_days, follow_up.STOCK_COVER_DAYS_SQL),
    "stale_inventory_publication": (follow_up.run_stale_inventory_publication, follow_up.STALE_INVENTORY_PUBLICATION_SQL),
    "nearby_stores": (stores.run_nearby_stores, stores.NEARBY_STORES_SQL),
    "unanswered_postings": (streams.run_unanswered_postings, streams.UNANSWERED_POSTINGS_SQL),
    "export_tables_csv": (exchange.run_export_tables_csv, exchange.EXPORT_TABLES_CSV_SQL),
    "propose_replenishment": (replenishment.run_propose_replenishment, replenishment.PROPOSE_REPLENISHMENT_SQL),
    "allocate_stock": (replenishment.run_allocate_stock, replenishment.ALLOCATE_STOCK_SQL),
}
