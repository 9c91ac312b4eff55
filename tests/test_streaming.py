"""Streaming jobs fed in several micro-batches and restarted equal the batch results."""

import pytest
from pyspark.sql import functions as F

from kirana.plans import picking
from kirana.sources import Tables
from kirana.streaming import jobs
from kirana.streaming import picks as P
from tests.builders import table, ts
from tests.compare import diff_rows


def _split_by_seq(spark, picks, folder, parts=4):
    """Write the picks as ``parts`` files in seq order (file names sort in that order)."""
    bounds = picks.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        picks.where(cond).coalesce(1).write.parquet(f"{folder}/staging/part{i}")
    return [f"{folder}/staging/part{i}" for i in range(parts)]


def _feed(spark, parts, source, upto):
    """Deliver the first ``upto`` parts; the file source takes files in arrival
    (modification time) order, so each part arrives a second after the previous one."""
    import glob
    import os
    import shutil
    import time
    base = time.time() - 1000
    for i, p in enumerate(parts[:upto]):
        for f in glob.glob(f"{p}/*.parquet"):
            target = f"{source}/{i:03d}.parquet"
            if not os.path.exists(target):
                shutil.copyfile(f, target)
                os.utime(target, (base + i, base + i))


@pytest.fixture()
def stream_dirs(workdir):
    import os
    os.makedirs(f"{workdir}/source")
    return workdir


def test_container_state_stream_matches_batch(spark, odd, stream_dirs):
    import os
    t = Tables(spark, odd)
    parts = _split_by_seq(spark, t.picks, stream_dirs)
    src, out, ck = f"{stream_dirs}/source", f"{stream_dirs}/out", f"{stream_dirs}/ck"
    _feed(spark, parts, src, 2)
    P.start_container_state(spark, src, t.erp_items, out, ck, files_per_batch=1, compact_every=2).awaitTermination()
    _feed(spark, parts, src, 4)  # restart from the checkpoint with more input
    P.start_container_state(spark, src, t.erp_items, out, ck, files_per_batch=1, compact_every=2).awaitTermination()
    assert any(d.startswith("compacted=") for d in os.listdir(f"{out}/heads"))
    got = P.read_container_state(spark, out)
    acc = picking.accepted_picks(t.picks, t.erp_items)
    heads = picking.container_headers(acc, picking.container_lines(acc))
    rejected = (picking.validate_picks(t.picks, t.erp_items).where(F.col("status") != "accepted")
                .groupBy("container").count())
    want = (heads.join(rejected, "container", "left")
            .select("container", "destination", "sk_block", "picker", "session", "lines",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rejected")))
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_dedup_stream_restart_neither_loses_nor_repeats(spark, odd, stream_dirs):
    t = Tables(spark, odd)
    parts = _split_by_seq(spark, t.picks, stream_dirs)
    src, out, ck = f"{stream_dirs}/source", f"{stream_dirs}/out", f"{stream_dirs}/ck"
    _feed(spark, parts, src, 1)
    P.start_picks_dedup(spark, src, out, ck, files_per_batch=1).awaitTermination()
    _feed(spark, parts, src, 4)
    P.start_picks_dedup(spark, src, out, ck, files_per_batch=1).awaitTermination()
    P.start_picks_dedup(spark, src, out, ck, files_per_batch=1).awaitTermination()  # nothing new
    got = spark.read.parquet(out)
    assert got.count() == got.select("pick_id").distinct().count() == t.picks.select("pick_id").distinct().count()


def test_an_old_file_arriving_last_loses_nothing(spark, sf001, stream_dirs):
    t = Tables(spark, sf001)
    first, *rest = _split_by_seq(spark, t.picks, stream_dirs)
    src, out, ck = f"{stream_dirs}/source", f"{stream_dirs}/out", f"{stream_dirs}/ck"
    _feed(spark, [*rest, first], src, 4)
    P.start_picks_dedup(spark, src, out, ck, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("pick_id").distinct().count() == t.picks.select("pick_id").distinct().count()


def test_a_replayed_batch_counts_once(spark, stream_dirs):
    picks = table(spark, "picks", [{"pick_id": p, "received_at": ts("2025-03-01 10:00:00")} for p in "abb"])
    seen = f"{stream_dirs}/seen"
    new = P.unseen_submissions(picks, seen, 0)
    assert new.count() == 2
    P.remember(new, seen, 0)
    assert P.unseen_submissions(picks, seen, 0).count() == 2     # the same micro-batch again
    assert P.unseen_submissions(picks, seen, 1).count() == 0     # copies in a later one


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (1, 2, 3, 0)])
def test_hourly_stream_matches_batch(spark, sf001, stream_dirs, order):
    t = Tables(spark, sf001)
    parts = _split_by_seq(spark, t.picks, stream_dirs)
    parts = [parts[i] for i in order]
    src, out, ck = f"{stream_dirs}/source", f"{stream_dirs}/out", f"{stream_dirs}/ck"
    _feed(spark, parts, src, 4)
    P.start_hourly_throughput(spark, src, out, ck, files_per_batch=1).awaitTermination()
    got = P.read_hourly_throughput(spark, out)
    s = t.picks.where(F.col("received_at") <= F.col("picked_at") + F.expr("INTERVAL 2 HOURS")) \
        .dropDuplicates(["pick_id"])
    want = s.groupBy("source_warehouse", F.date_trunc("hour", "picked_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("picks"), F.sum("picked").cast("decimal(28,3)").alias("picked"))
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_a_micro_batch_reads_only_the_parts_of_its_containers(spark, stream_dirs):
    picks = table(spark, "picks", [{"pick_id": f"p{i}", "seq": i, "container": f"C{i}", "item": "i", "requested_product_code": "t", "destination": "S",
                                    "sk_block": "A", "received_at": ts("2025-03-01 10:00:00")} for i in range(200)])
    items = table(spark, "erp_items", [{"item_code": "i", "has_variants": 0, "variant_of": "t"}])
    P.container_state_batch(spark, picks, items, stream_dirs, 0)
    parts = {r.part for r in picks.where("seq < 2").select(P.container_part().alias("part")).collect()}
    read = P._prior(spark, f"{stream_dirs}/state", 1, P.STATE_SCHEMA, sorted(parts))
    assert {int(f.split("part=")[1].split("/")[0]) for f in read.inputFiles()} == parts
    assert 2 <= read.count() < 40
    before = sorted(map(tuple, P.read_container_state(spark, stream_dirs).collect()))
    P.container_state_batch(spark, picks, items, stream_dirs, 0)        # the same micro-batch again
    assert sorted(map(tuple, P.read_container_state(spark, stream_dirs).collect())) == before and len(before) == 200


def test_a_micro_batch_writes_few_files(spark, stream_dirs):
    import glob
    days = [ts(f"2025-{m:02d}-{d:02d} 10:00:00") for m in range(1, 5) for d in range(1, 28)]
    picks = table(spark, "picks", [{"pick_id": f"p{i}", "received_at": days[i % len(days)]} for i in range(2000)]).repartition(8)
    P.remember(picks, f"{stream_dirs}/seen", 0)
    assert len(glob.glob(f"{stream_dirs}/seen/*/*.parquet")) <= 8


@pytest.mark.parametrize("job, names", [
    (jobs.run_picks_hourly_throughput_stream, ["picks"]),
    (jobs.run_picks_stream_dedup, ["picks"]),
    (jobs.run_container_state_stream, ["picks", "erp_items"]),
    (jobs.run_streaming_price_audit, ["billing_lines", "billing_docs", "item_prices"]),
    (jobs.run_unanswered_postings, ["billing_docs", "posting_receipts"]),
])
def test_tables_may_be_folders_of_files(spark, sf001, workdir, job, names):
    for name in names:
        Tables(spark, sf001)[name].repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    want = job(spark, sf001)
    got = job(spark, workdir)
    assert want.count() > 0 and not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
