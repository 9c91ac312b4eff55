"""Streaming jobs over warehouse pick submissions.

Client retries repeat a submission as identical rows (same ``pick_id``, same times), possibly
much later. Copies share ``received_at``, so what was taken before is looked up in a table
partitioned by the month of receipt: a micro-batch reads only the months it holds itself, no
submission is dropped for arriving late, and nothing grows in memory. Rows are brought together
by month before they are written, so a micro-batch adds few files; Spark splits large months.

The tables hold UTC wall-clock ``TIMESTAMP_NTZ``, so hours and days are UTC ones whatever the
session time zone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import keep_last
from kirana.plans.picking import item_check
from kirana.schemas import TABLES
from kirana.session import list_dirs, path_exists
from kirana.sources import write_once

LATE_AFTER = "2 hours"       # a submission received later than this after picking is late


def read_picks_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """The pick submissions in the folder ``path`` (files matching ``glob``, if given) as a
    stream, with an explicit schema. Files are taken in arrival (modification time) order,
    so producers must deliver them in seq order."""
    reader = spark.readStream.schema(TABLES["picks"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


SEEN_SCHEMA = "pick_id string, batch_id bigint"


def received_month() -> Column:
    """The month a submission was received; rows without a time share one of their own."""
    return F.coalesce(F.date_format("received_at", "yyyy-MM"), F.lit("none"))


def _append(rows: DataFrame, table: str, by: str) -> None:
    rows.hint("rebalance", by).write.mode("append").partitionBy(by).parquet(table)


def _same_months(batch: DataFrame, table: str, schema: str) -> DataFrame:
    """Rows of ``table``, a folder partitioned by ``received_in``, for the months in ``batch``."""
    spark = batch.sparkSession
    months = {f"received_in={r.month}" for r in batch.select(received_month().alias("month")).distinct().collect()}
    folders = [f"{table}/{d}" for d in list_dirs(spark, table) if d in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def unseen_submissions(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The submissions of ``batch`` that no earlier micro-batch took, each once. A replayed
    micro-batch gets the same rows again."""
    before = _same_months(batch, seen, SEEN_SCHEMA).where(F.col("batch_id") < batch_id)
    return batch.dropDuplicates(["pick_id"]).join(before, "pick_id", "left_anti")


def remember(taken: DataFrame, seen: str, batch_id: int) -> None:
    """Note the submissions as taken, as a micro-batch's last step. Noting one twice is harmless."""
    _append(taken.select("pick_id", F.lit(batch_id).cast("bigint").alias("batch_id"), received_month().alias("received_in")), seen, "received_in")


# ---------------------------------------------------------------- deduplicated ingest

DEDUP_COLUMNS = ["pick_id", "seq", "container", "item", "picked", "picked_at", "received_at"]


def start_picks_dedup(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None,
                      glob: str | None = None):
    """Append each submission once to the Parquet table ``out``, partitioned by month of receipt.

    The table itself says what was taken: a micro-batch adds what is missing from it, so one
    that was stopped halfway and runs again completes its rows and repeats none.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        known = _same_months(batch, out, "pick_id string")
        new = batch.select(*DEDUP_COLUMNS).dropDuplicates(["pick_id"]).join(known, "pick_id", "left_anti")
        _append(new.withColumn("received_in", received_month()), out, "received_in")

    return (read_picks_stream(spark, source, files_per_batch, glob).writeStream.foreachBatch(step)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- hourly throughput

def start_hourly_throughput(spark: SparkSession, source: str, out: str, checkpoint: str,
                            files_per_batch: int | None = None, glob: str | None = None):
    """Picks and picked quantity per warehouse and hour of picking, each pick_id once, without
    submissions received more than two hours after picking.

    Each micro-batch writes the sums of its new submissions once, to a folder of its own;
    ``read_hourly_throughput`` adds them up, so files may arrive in any order.
    """
    on_time = F.col("received_at") <= F.col("picked_at") + F.expr(f"INTERVAL {LATE_AFTER}")

    def step(batch: DataFrame, batch_id: int) -> None:
        new = unseen_submissions(batch.where(on_time), f"{out}/seen", batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_once(new.groupBy("source_warehouse", F.window("picked_at", "1 hour").alias("w"))
                       .agg(F.count(F.lit(1)).alias("picks"), F.sum("picked").alias("picked"))
                       .select("source_warehouse", F.col("w.start").alias("window_start"), "picks", "picked"),
                       f"{out}/sums/batch_id={batch_id}")
            remember(new, f"{out}/seen", batch_id)
        finally:
            new.unpersist()

    return (read_picks_stream(spark, source, files_per_batch, glob).writeStream.foreachBatch(step)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hourly_throughput(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(f"{out}/sums").groupBy("source_warehouse", "window_start")
            .agg(F.sum("picks").alias("picks"), F.sum("picked").cast("decimal(28,3)").alias("picked")))


# ---------------------------------------------------------------- continuous container state

def _folders(spark: SparkSession, path: str, before: float) -> list[str]:
    """The folders holding everything written by micro-batches numbered below ``before``:
    the newest complete compaction (``compacted=<n>``, covering batches up to n) and the
    batch folders after it (``batch_id=<k>``)."""
    names = list_dirs(spark, path)
    done = [int(d.split("=")[1]) for d in names if d.startswith("compacted=")
            and int(d.split("=")[1]) < before and path_exists(spark, f"{path}/{d}/_SUCCESS")]
    base = max(done) if done else -1
    batches = sorted(int(d.split("=")[1]) for d in names if d.startswith("batch_id="))
    keep = [f"{path}/compacted={base}"] if done else []
    return keep + [f"{path}/batch_id={k}" for k in batches if base < k < before]


CONTAINER_PARTS = 32        # folders that containers are spread over by a hash


def container_part() -> Column:
    return F.pmod(F.xxhash64("container"), F.lit(CONTAINER_PARTS)).cast("int")


def _prior(spark: SparkSession, path: str, batch_id: float, schema: str, parts: list[int] | None = None) -> DataFrame:
    """Rows written by micro-batches numbered below ``batch_id``: all, or only those in the folders ``parts``."""
    wanted = {f"part={p}" for p in (range(CONTAINER_PARTS) if parts is None else parts)}
    folders = [f"{f}/{d}" for f in _folders(spark, path, batch_id) for d in list_dirs(spark, f) if d in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _write_parts(rows: DataFrame, path: str) -> None:
    write_once(rows.withColumn("part", container_part()).hint("rebalance", "part"), path, ["part"])


STATE_SCHEMA = "container string, seq0 bigint, pick0 string, dest0 string, block0 string"
LINE_SCHEMA = "container string, item_request string"
HEAD_SCHEMA = ("container string, seq bigint, pick_id string, destination string, sk_block string, picker string, "
               "session string")
REJECT_SCHEMA = "container string, rejected bigint"


def container_state_batch(spark: SparkSession, batch: DataFrame, items: DataFrame, out: str, batch_id: int) -> None:
    """Advance container state by one micro-batch of new submissions.

    State lives in append-only tables, one folder per micro-batch: the state a container
    takes from its first accepted pick, the (container, item request) lines, header
    candidates and rejected counts. Each is split by a hash of the container, and a batch
    reads only the parts of its own containers. It reads only earlier batches' folders and
    writes its own once, so a replayed batch changes nothing. Within the batch the
    picks are validated as in the batch job: the first item-valid pick of a container
    without state fixes it, later picks are compared with it.
    """
    batch = unseen_submissions(batch, f"{out}/seen", batch_id).persist(StorageLevel.MEMORY_AND_DISK)  # every write below reads it
    try:
        if not batch.isEmpty():
            _advance(spark, batch, items, out, batch_id)
            remember(batch, f"{out}/seen", batch_id)
    finally:
        batch.unpersist()


def _advance(spark: SparkSession, batch: DataFrame, items: DataFrame, out: str, batch_id: int) -> None:
    subs = item_check(batch, items)
    keys = subs.select("container").distinct()
    parts = [r.part for r in keys.select(container_part().alias("part")).distinct().collect()]
    prior_state = _prior(spark, f"{out}/state", batch_id, STATE_SCHEMA, parts).join(keys, "container", "left_semi")
    new_first = (subs.where(F.col("item_fail").isNull()).join(prior_state, "container", "left_anti")
                 .groupBy("container")
                 .agg(F.min_by(F.struct("seq", "pick_id", "destination", "sk_block"), F.struct("seq", "pick_id"))
                      .alias("f"))
                 .select("container", F.col("f.seq").alias("seq0"), F.col("f.pick_id").alias("pick0"),
                         F.col("f.destination").alias("dest0"), F.col("f.sk_block").alias("block0")))
    new_first = new_first.persist(StorageLevel.MEMORY_AND_DISK)
    state = prior_state.unionByName(new_first)
    j = subs.join(state, "container", "left")
    after = F.col("seq0").isNotNull() & (F.struct("seq", "pick_id") >= F.struct("seq0", "pick0"))
    first_itself = (F.col("seq") == F.col("seq0")) & (F.col("pick_id") == F.col("pick0"))
    status = (F.when(first_itself, F.lit("accepted"))
              .when(after & ~F.col("destination").eqNullSafe(F.col("dest0")), F.lit("destination"))
              .when(after & ~F.col("sk_block").eqNullSafe(F.col("block0")), F.lit("block"))
              .when(F.col("item_fail").isNotNull(), F.col("item_fail"))
              .otherwise(F.lit("accepted")))
    v = j.withColumn("status", status).persist(StorageLevel.MEMORY_AND_DISK)  # read by four writes below
    acc = v.where(F.col("status") == "accepted")
    prior_lines = _prior(spark, f"{out}/lines", batch_id, LINE_SCHEMA, parts)
    new_lines = (acc.select("container", "item_request").distinct()
                 .join(prior_lines.join(keys, "container", "left_semi"), ["container", "item_request"], "left_anti"))
    heads = acc.select("container", "seq", "pick_id", "destination", "sk_block", "picker", "session")
    rejected = v.where(F.col("status") != "accepted").groupBy("container").agg(F.count(F.lit(1)).alias("rejected"))
    for name, rows in (("state", new_first), ("lines", new_lines), ("heads", keep_last(heads, ["container"], [F.struct("seq", "pick_id")])),
                       ("rejected", rejected)):
        _write_parts(rows, f"{out}/{name}/batch_id={batch_id}")
    v.unpersist()
    new_first.unpersist()


def start_container_state(spark: SparkSession, source: str, items: DataFrame, out: str, checkpoint: str,
                          files_per_batch: int | None = None, glob: str | None = None, compact_every: int = 20):
    """Keep container state across micro-batches; every ``compact_every`` batches the
    state tables are compacted so a batch's reads stay bounded."""
    def step(df: DataFrame, batch_id: int) -> None:
        container_state_batch(spark, df, items, out, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_container_state(spark, out, batch_id)

    return (read_picks_stream(spark, source, files_per_batch, glob).writeStream.foreachBatch(step)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _reduce(name: str, df: DataFrame) -> DataFrame:
    """Fold a state table's rows to one row per key: the latest header candidate, summed
    rejections; state and lines rows are already unique."""
    if name == "heads":
        return keep_last(df, ["container"], [F.struct("seq", "pick_id")])
    if name == "rejected":
        return df.groupBy("container").agg(F.sum("rejected").alias("rejected"))
    return df


STATE_TABLES = {"state": STATE_SCHEMA, "lines": LINE_SCHEMA, "heads": HEAD_SCHEMA, "rejected": REJECT_SCHEMA}


def compact_container_state(spark: SparkSession, out: str, through: int) -> None:
    """Fold everything written by batches up to ``through`` into ``compacted=<through>``
    folders, so later batches read one folder per table instead of every earlier one.
    Readers use a compaction only once its write has completed (``_SUCCESS``)."""
    for name, schema in STATE_TABLES.items():
        path = f"{out}/{name}"
        _write_parts(_reduce(name, _prior(spark, path, through + 1, schema)), f"{path}/compacted={through}")


def read_container_state(spark: SparkSession, out: str) -> DataFrame:
    """Current container headers: last accepted pick's fields, line and rejection counts."""
    def table(name):
        return _prior(spark, f"{out}/{name}", float("inf"), STATE_TABLES[name])
    heads = keep_last(table("heads"), ["container"], [F.struct("seq", "pick_id")])
    lines = table("lines").groupBy("container").agg(F.count(F.lit(1)).alias("lines"))
    rejected = table("rejected").groupBy("container").agg(F.sum("rejected").alias("rejected"))
    return (heads.join(lines, "container", "left").join(rejected, "container", "left")
            .select("container", "destination", "sk_block", "picker", "session",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))
