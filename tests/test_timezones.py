"""Results do not depend on the session time zone: tables hold UTC wall-clock times and
every local-time rule names its zone."""

import pytest

from kirana.plans import analytics, billing, picking
from kirana.streaming import jobs as streams
from tests.compare import diff_rows

JOBS = [billing.run_delivery_to_invoice_lag, billing.run_audit_invoice_prices, analytics.run_customer_monthly_billing,
        picking.run_pick_fill_rate, streams.run_picks_hourly_throughput_stream]


@pytest.mark.parametrize("job", JOBS)
def test_same_result_in_any_session_zone(spark, sf001, job):
    base = [tuple(r) for r in job(spark, sf001).collect()]
    try:
        for tz in ("Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert not diff_rows(base, [tuple(r) for r in job(spark, sf001).collect()]), tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
