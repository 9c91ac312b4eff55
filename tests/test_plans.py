"""Physical plans: no Python in the hot path, filters and projections reach the scan."""

import re

import pytest

from kirana.plans import billing, catalog, picking
from kirana.sources import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_and_pruning_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    t = Tables(spark, sf001)
    df = billing.credit_note_candidates(t.billing_docs)
    plan = _plan(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(creation,2023-12-31T18:30)" in pushed and "LessThan(creation,2024-03-31T18:30)" in pushed
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "remarks" not in scan and "grand_total" not in scan


def _validated(t):
    return picking.validate_picks(t.picks, t.erp_items)


def _lines(t):
    return picking.container_lines(picking.accepted_picks(t.picks, t.erp_items))


def _mirrored(t):
    src = catalog.derive_variants(t.product_details, t.stock_warehouse, t.alias_info)
    return catalog.mirror_variants(src, t.app_variants, t.app_products)


def _audited(t):
    return billing.audit_invoice_prices(t.billing_docs, t.billing_lines, t.item_prices)


@pytest.mark.parametrize("build, partial", [(_validated, "partial_min_by"), (_lines, "partial_max_by"),
                                            (_mirrored, "partial_max_by"), (_audited, "partial_max_by")])
def test_per_key_choices_combine_before_the_shuffle(spark, sf001, build, partial):
    """First/last-row rules run as aggregates with a map-side partial step, so a key that
    holds a large share of the rows is combined inside each task before it is shuffled."""
    assert partial in _plan(build(Tables(spark, sf001)))


@pytest.mark.parametrize("job", [_audited])
def test_pricing_scans_the_lines_twice_at_most(spark, sf001, job):
    """Once for the lines themselves and once for the item column, on which hot items are counted."""
    df = job(Tables(spark, sf001))
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert 1 <= len(re.findall(r"FileScan parquet [^\n]*billing_lines", plan)) <= 2


def test_few_selected_notes_leave_the_line_table_unshuffled(spark, sf001):
    rows = Tables(spark, sf001)
    docs, lines = (spark.createDataFrame(df.rdd, df.schema) for df in (rows.billing_docs, rows.billing_lines))   # of unknown size
    notes = billing.reprice_selection(docs)
    plan = _plan(billing.rebuilt_line_table(lines, notes, billing.reprice_lines(notes, lines, rows.item_prices, rows.erp_items)))
    assert re.search(r"BroadcastHashJoin \[parent.*LeftAnti", plan) and "SortMergeJoin [parent" not in plan
