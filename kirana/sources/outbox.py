"""Outboxes: tables of request bodies for delivery.

Instead of calling a remote service row by row, a job adds one row with a JSON body per request
to an outbox, a Parquet table. The table itself says what was handed over, so there is no moment
at which a body is written but not recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators import keep_last
from kirana.sources.tables import stored_rows


def write_outbox(bodies: DataFrame, outbox: str, key: str, body: str = "body") -> None:
    """Add the bodies that differ from the newest one that the outbox holds for their ``key``: new ones, and those
    that have changed since, also back to what was sent before."""
    kind = dict(bodies.dtypes)[key]
    sent = stored_rows(bodies.sparkSession, outbox, f"`{key}` {kind}, digest string, run bigint")
    run = (sent.agg(F.max("run")).first()[0] or 0) + 1
    newest = keep_last(sent, [key], ["run", "digest"]).select(key, "digest")
    rows = bodies.select(key, body, F.sha2(F.col(body), 256).alias("digest"))
    rows.join(newest, [key, "digest"], "left_anti").withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(outbox)


def request_body(df: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``body``: the JSON object of the chosen fields, nulls included."""
    return df.withColumn("body", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))
