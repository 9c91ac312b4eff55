"""Receipts of posted invoices: reply times within the stated error, and a stream that reports what is
unanswered whatever order rows arrive in."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from kirana.plans import postings
from kirana.schemas import INTAKE_TABLES
from kirana.streaming.postings import start_unanswered
from tests.builders import table, ts

START = ts("2024-05-01 00:00:00")


def invoices(spark, times):
    return table(spark, "billing_docs", [{"name": f"SI-{i}", "doctype": "Sales Invoice", "creation": t} for i, t in enumerate(times)])


def receipts(spark, rows):
    return table(spark, "posting_receipts", [{"receipt_id": str(i), "posted_at": t, "receipt": r} for i, (r, t) in enumerate(rows)],
                 INTAKE_TABLES["posting_receipts"])


def test_quantiles_from_merged_days_stay_within_the_rank_error(spark, workdir):
    rng = random.Random(2)
    times = [START + dt.timedelta(minutes=rng.randrange(90 * 24 * 60)) for _ in range(20_000)]
    waits = [None if rng.random() < 0.1 else round(rng.lognormvariate(3, 1), 6) for _ in times]
    answers = [(f"SI-{i} | S | Total: 1", t + dt.timedelta(seconds=w)) for i, (t, w) in enumerate(zip(times, waits)) if w is not None]
    answers += [("SI-1", times[1] - dt.timedelta(seconds=1)), (None, START), ("unknown", START)]
    report = postings.delivery_latency_report(invoices(spark, times), receipts(spark, answers), workdir).collect()
    months = {}
    for i, (t, w) in enumerate(zip(times, waits)):
        real = None if w is None else (answers and w)
        months.setdefault(f"{t + dt.timedelta(hours=5.5):%Y-%m}", []).append(real)
    assert {r.month for r in report} == set(months)
    for r in report:
        known = [w for w in months[r.month] if w is not None]
        assert (r.deliveries, r.replies, r.failed) == (len(months[r.month]), len(known), len(months[r.month]) - len(known))
        for q, value in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            assert min(abs(value - w) for w in known) < 1e-6
            below, upto = sum(w < value - 1e-7 for w in known), sum(w <= value + 1e-7 for w in known)
            assert below <= math.ceil(q * len(known)) + 0.01 * len(known) and upto >= math.ceil(q * len(known)) - 0.01 * len(known)
    assert spark.read.parquet(f"{workdir}/failed").count() == sum(w is None for w in waits)
    whole = postings.period_report(spark.read.parquet(f"{workdir}/days"), F.lit("all"), "period").first()
    assert whole.deliveries == 20_000 and whole.failed == sum(w is None for w in waits)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_unanswered_invoices_come_out_once_in_any_order(spark, workdir, order):
    times = [START + dt.timedelta(days=i) for i in range(30)]
    docs = invoices(spark, times)
    after = {i: [0, 60, 60.000001, 3600, -1][i % 5] for i in range(25)}        # five have no receipt at all
    answers = receipts(spark, [(f"SI-{i} | x" if i % 2 else f"SI-{i}", times[i] + dt.timedelta(seconds=s)) for i, s in after.items()] * 2 + [(None, START)])
    for name, rows in (("docs", docs), ("receipts", answers)):
        for k, part in enumerate(order):
            rows.where(F.pmod(F.hash(*rows.columns[:1]), F.lit(3)) == part).coalesce(1).write.parquet(f"{workdir}/{name}/{k}")

    def run(parts, closing=False):
        for name in ("docs", "receipts"):
            os.makedirs(f"{workdir}/in-{name}", exist_ok=True)
            for k in parts:
                for f in os.listdir(f"{workdir}/{name}/{k}"):
                    if f.endswith(".parquet") and not os.path.exists(f"{workdir}/in-{name}/{k}.parquet"):
                        os.link(f"{workdir}/{name}/{k}/{f}", f"{workdir}/in-{name}/{k}.parquet")
        start_unanswered(spark, f"{workdir}/in-docs", f"{workdir}/out", f"{workdir}/checkpoint", closing=closing,
                         receipts_source=f"{workdir}/in-receipts").awaitTermination()
        return sorted(r.name for r in spark.read.schema("name string").parquet(f"{workdir}/out").collect())

    assert run([0]) == run([1, 2]) == []
    expected = sorted(f"SI-{i}" for i in range(30) if i >= 25 or i % 5 > 1)
    assert run([], closing=True) == expected
    assert run([], closing=True) == expected
