"""Neighbours on a globe, against a comparison of all stores. All places are made up for the tests."""

import math
import random

from kirana.plans import stores
from kirana.plans.replenishment import propose_replenishment
from tests.builders import D, table, ts


def distance(a, b):
    (la, na), (lb, nb) = (map(math.radians, x) for x in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((nb - na) / 2) ** 2
    return 2 * stores.EARTH_KM * math.asin(min(1, math.sqrt(h)))


def test_neighbours_match_comparing_all_stores(spark):
    rng = random.Random(4)
    places = {}
    for k, (lat, lng) in enumerate([(12.9, 77.6), (0, 180), (0, -180), (89.99, 10), (-90, 0), (60, 179.95), (45, 0)]):
        for i in range(25):
            places[f"S{k}{i:02d}"] = (max(-90.0, min(90.0, lat + rng.uniform(-0.15, 0.15))), lng + rng.uniform(-0.15, 0.15))
    places |= {"T1": (12.9, 77.6), "T2": (12.9, 77.6), "T3": (None, 77.6), "T4": (12.9, None)}
    shops = table(spark, "stores", [{"store_id": s, "lat": a, "lng": b} for s, (a, b) in places.items()])
    for km in (10, 0.5, 3000):
        expected = {}
        known = {s: p for s, p in places.items() if None not in p}
        for s, p in known.items():
            near = sorted((distance(p, q), t) for t, q in known.items() if t != s)
            expected |= {(s, t): i for i, (d, t) in enumerate((x for x in near if x[0] <= km), 1)}
        found = {(r.store_id, r.neighbour_id): r.position for r in stores.nearby_stores(shops, km).collect()}
        assert found.keys() == expected.keys()
        assert sum(found[k] != expected[k] for k in found) <= 0.001 * len(found)      # distances equal but for rounding


def test_neighbours_need_no_cross_join(spark, sf001):
    plan = stores.run_nearby_stores(spark, sf001)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_orders_come_in_whole_bundles_within_the_cap(spark):
    docs = table(spark, "billing_docs", [{"name": "D", "doctype": "Delivery Note", "docstatus": 1, "customer": "S", "creation": ts("2025-03-20 00:00:00")}])
    cases = {"a": (61, 12, 20, 12), "b": (61, 12, None, 24), "c": ("48.001", 12, 99, 24), "d": (48, 12, 99, 12), "e": (5, 0, -3, 0), "f": ("0.001", 1, 5, 1)}
    lines = table(spark, "billing_lines", [{"name": i, "parent": "D", "item_code": i, "qty": D(q)} for i, (q, *_) in cases.items()])
    variants = table(spark, "app_variants", [{"id": i, "erpId": i, "productId": "p", "bundleQty": b, "maxQty": m, "updatedAt": ts("2025-01-01 00:00:00")}
                                             for i, (_, b, m, _) in cases.items()])
    assert {r.item_code: r.order_qty for r in propose_replenishment(docs, lines, variants).collect()} == {i: c[3] for i, c in cases.items()}
