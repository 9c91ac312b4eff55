"""Pick validation and container lines equal a plain sequential fold, on random inputs.

Submissions are generated at random (made up for the test): containers, destinations,
blocks, items that are templates or variants of another product, repeated requests and
client retries that repeat a submission as identical rows."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kirana.plans import picking
from tests.builders import table, ts

ITEMS = [{"item_code": "T", "has_variants": 1}, {"item_code": "V1", "has_variants": 0, "variant_of": "P1"},
         {"item_code": "V2", "has_variants": 0, "variant_of": "P2"}]

pick = st.tuples(st.sampled_from(["C1", "C2", "C3"]), st.sampled_from(["S1", "S2"]), st.sampled_from(["K1", "K2"]),
                 st.sampled_from(["T", "V1", "V2", "X"]), st.sampled_from(["P1", "P2"]),
                 st.sampled_from(["R1", "R2"]), st.integers(1, 9), st.integers(0, 9), st.booleans())


def fold(rows):
    """The reference: walk each container's submissions in seq order."""
    items = {i["item_code"]: i for i in ITEMS}
    state, status, lines = {}, {}, {}
    for r in sorted(rows, key=lambda r: (r["seq"], r["pick_id"])):
        if r["pick_id"] in status:
            continue
        dest, blk = state.get(r["container"], (None, None))
        it = items.get(r["item"])
        if dest is not None and dest != r["destination"]:
            s = "destination"
        elif blk is not None and blk != r["sk_block"]:
            s = "block"
        elif it is not None and it["has_variants"] == 1:
            s = "template"
        elif it is None or it.get("variant_of") != r["requested_product_code"]:
            s = "variant_of"
        else:
            s = "accepted"
            state[r["container"]] = (r["destination"], r["sk_block"])
            key = (r["container"], r["item_request"])
            if key in lines:
                lines[key] = lines[key][:1] + (r["qty"],)
            else:
                lines[key] = (r["picked"], r["picked"])
        status[r["pick_id"]] = s
    return status, {k: v[-1] for k, v in lines.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(pick, min_size=1, max_size=25))
def test_validation_equals_sequential_fold(spark, draws):
    rows, seq = [], 0
    for c, d, k, item, req, ir, qty, picked, retry in draws:
        seq += 1
        r = {"pick_id": f"p{seq}", "seq": seq, "container": c, "destination": d, "sk_block": k, "item": item,
             "requested_product_code": req, "item_request": ir, "qty": Decimal(qty), "picked": Decimal(picked),
             "picked_at": ts("2024-01-01 10:00:00"), "express_checkout": "0"}
        rows.append(r)
        if retry:
            rows.append(dict(r))
    picks = table(spark, "picks", rows)
    items = table(spark, "erp_items", ITEMS)
    want_status, want_lines = fold(rows)
    got = {r.pick_id: r.status for r in picking.validate_picks(picks, items).collect()}
    assert got == want_status
    lines = picking.container_lines(picking.accepted_picks(picks, items)).collect()
    assert {(r.container, r.item_request): r.qty for r in lines} == want_lines
