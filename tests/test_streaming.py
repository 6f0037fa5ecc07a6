"""Stream jobs: the final result equals the batch result, however the input is split into
micro-batches, and after a stop and restart."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from skyledger.plans import audit
from skyledger.streaming import jobs
from tests.oracle import run_duckdb


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def land_in_order(folder):
    """Give the part files increasing modification times, as files landing one after another do;
    the file stream takes files in that order."""
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    now = time.time()
    for i, f in enumerate(parts):
        os.utime(f"{folder}/{f}", (now + i, now + i))


def split_table(spark, src_root, dst_root, name, parts, order):
    """Copy one table into ``parts`` files, in ``order``, to drive several micro-batches."""
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    out = f"{dst_root}/{name}.parquet"
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.mode("overwrite").parquet(out)
    land_in_order(out)
    return out


def test_audit_stream_equals_batch(spark, sf001, scratch):
    split_table(spark, sf001, scratch, "ticket_changes", 4, "change_id")
    got = jobs.ticket_audit_stream(spark, scratch, f"{scratch}/w", files_per_batch=1)
    want = audit.ticket_audit_log(spark, sf001).drop("aud_id")
    cols = jobs.AUDIT_STREAM_COLUMNS
    assert _rows(got, cols) == _rows(want.select(*cols), cols)


def test_daily_sales_stream_equals_batch_and_survives_restart(spark, sf001, scratch):
    src = split_table(spark, sf001, f"{scratch}/all", "tickets", 4, "ticket_id")
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    live = f"{scratch}/live/tickets.parquet"
    os.makedirs(live)
    for f in files[:2]:
        shutil.copy(f"{src}/{f}", live)
    jobs.daily_sales_stream(spark, f"{scratch}/live", f"{scratch}/w", files_per_batch=1)
    # Copies of the first files' rows arrive again in a later file: they must not count twice.
    spark.read.parquet(f"{src}/{files[0]}").limit(50).write.parquet(f"{scratch}/dup")
    for f in os.listdir(f"{scratch}/dup"):
        if f.endswith(".parquet"):
            shutil.copy(f"{scratch}/dup/{f}", f"{live}/zz-{f}")
    for f in files[2:]:
        shutil.copy(f"{src}/{f}", live)
    land_in_order(live)
    got = jobs.daily_sales_stream(spark, f"{scratch}/live", f"{scratch}/w", files_per_batch=1)
    want = run_duckdb(
        "SELECT purchase_date, COUNT(*) AS tickets, SUM(final_price) AS revenue FROM "
        "(SELECT DISTINCT ticket_id, purchase_date, final_price FROM tickets WHERE purchase_date IS NOT NULL) GROUP BY 1",
        sf001,
    )
    got_rows = {(r.purchase_date, r.tickets, r.revenue) for r in got.collect()}
    want_rows = {(r.purchase_date, r.tickets, r.revenue) for r in want.itertuples()}
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows


@pytest.mark.parametrize("parts", [1, 5])
def test_change_rate_stream_equals_batch(spark, sf001, scratch, parts):
    split_table(spark, sf001, scratch, "ticket_changes", parts, "change_id")
    got = jobs.change_rate_by_hour_stream(spark, scratch, f"{scratch}/w", files_per_batch=1)
    want = run_duckdb(jobs.CHANGE_RATE_BY_HOUR_SQL, sf001)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        ((r.window_start.to_pydatetime(), r.operation, r.changes) for r in want.itertuples()), key=repr
    )


@pytest.mark.parametrize("parts", [1, 3])
def test_feed_dedup_stream(spark, sf001, scratch, parts):
    split_table(spark, sf001, scratch, "flight_feed", parts, "received_at")
    got = jobs.feed_delivery_dedup_stream(spark, scratch, f"{scratch}/w", files_per_batch=1)
    want = run_duckdb(jobs.FEED_DELIVERY_DEDUP_SQL, sf001)
    keys = [(r.file_name, r.line_no) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == sorted(zip(want.file_name, want.line_no))


def test_guarded_ingest_stream(spark, sf001, scratch):
    split_table(spark, sf001, scratch, "flight_feed", 3, "received_at")
    for name in ("routes", "planes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    got = jobs.flight_guarded_ingest_stream(spark, scratch, f"{scratch}/w", files_per_batch=1)
    whole = jobs.flight_guarded_ingest_stream(spark, sf001, f"{scratch}/w1")
    cols = ["file_name", "received_at", "accepted", "flight_rows", "bad_rows"]
    assert _rows(got, cols) == _rows(whole, cols)
    deliveries = spark.read.parquet(f"{sf001}/flight_feed.parquet").select("file_name", "received_at").distinct()
    assert got.count() == deliveries.count()
    from skyledger.streaming.common import BatchLog

    flights = BatchLog(f"{scratch}/w/flights").read(spark)
    accepted = got.where("accepted").agg(F.sum("flight_rows")).first()[0] or 0
    assert (0 if flights is None else flights.count()) == accepted
    quarantined = BatchLog(f"{scratch}/w/quarantine").read(spark)
    rejected = got.where("not accepted").select("file_name", "received_at")
    lines = spark.read.parquet(f"{sf001}/flight_feed.parquet").dropDuplicates(["file_name", "line_no", "received_at"])
    want_lines = lines.join(rejected, ["file_name", "received_at"], "left_semi").count()
    assert (0 if quarantined is None else quarantined.count()) == want_lines


def test_audit_stream_survives_restart_and_late_replays(spark, sf001, scratch):
    src = split_table(spark, sf001, f"{scratch}/all", "ticket_changes", 4, "change_id")
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    live = f"{scratch}/live/ticket_changes.parquet"
    os.makedirs(live)
    for f in files[:2]:
        shutil.copy(f"{src}/{f}", live)
    land_in_order(live)
    jobs.ticket_audit_stream(spark, f"{scratch}/live", f"{scratch}/w", files_per_batch=1)
    # Replays of changes already audited arrive with the rest of the feed, after a restart.
    spark.read.parquet(f"{src}/{files[1]}").limit(40).write.parquet(f"{scratch}/replays")
    for f in files[2:]:
        shutil.copy(f"{src}/{f}", live)
    for f in os.listdir(f"{scratch}/replays"):
        if f.endswith(".parquet"):
            shutil.copy(f"{scratch}/replays/{f}", f"{live}/zz-{f}")
    land_in_order(live)
    got = jobs.ticket_audit_stream(spark, f"{scratch}/live", f"{scratch}/w", files_per_batch=1)
    want = audit.ticket_audit_log(spark, sf001).drop("aud_id")
    cols = jobs.AUDIT_STREAM_COLUMNS
    assert _rows(got, cols) == _rows(want.select(*cols), cols)


def _part(folder):
    return next(f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet"))


def test_feed_dedup_drops_copies_in_later_batches(spark, sf001, scratch):
    """A delivery loaded twice, the copy landing in a later batch, passes its lines once."""
    feed = spark.read.parquet(f"{sf001}/flight_feed.parquet")
    first_at = feed.agg(F.min("received_at")).first()[0]
    first = feed.where(F.col("received_at") == F.lit(first_at))
    rest = feed.where(F.col("received_at") != F.lit(first_at))
    first.coalesce(1).write.parquet(f"{scratch}/first")
    rest.coalesce(1).write.parquet(f"{scratch}/rest")
    live = f"{scratch}/live/flight_feed.parquet"
    os.makedirs(live)
    shutil.copy(_part(f"{scratch}/first"), f"{live}/a.parquet")
    land_in_order(live)
    jobs.feed_delivery_dedup_stream(spark, f"{scratch}/live", f"{scratch}/w", files_per_batch=1)
    shutil.copy(_part(f"{scratch}/first"), f"{live}/b.parquet")
    shutil.copy(_part(f"{scratch}/rest"), f"{live}/c.parquet")
    land_in_order(live)
    got = jobs.feed_delivery_dedup_stream(spark, f"{scratch}/live", f"{scratch}/w", files_per_batch=1)
    want = run_duckdb(jobs.FEED_DELIVERY_DEDUP_SQL, sf001)
    keys = [(r.file_name, r.line_no) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == sorted(zip(want.file_name, want.line_no))


def test_guarded_ingest_restart_after_drain(spark, sf001, scratch):
    """Drain, restart with more deliveries and a copy of a decided one: every delivery is decided
    once, and the result equals one run over all input."""
    feed = spark.read.parquet(f"{sf001}/flight_feed.parquet")
    first_at = feed.agg(F.min("received_at")).first()[0]
    feed.where(F.col("received_at") == F.lit(first_at)).coalesce(1).write.parquet(f"{scratch}/first")
    feed.where(F.col("received_at") != F.lit(first_at)).coalesce(1).write.parquet(f"{scratch}/rest")
    for name in ("routes", "planes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/live/{name}.parquet")
    live = f"{scratch}/live/flight_feed.parquet"
    os.makedirs(live)
    shutil.copy(_part(f"{scratch}/first"), f"{live}/a.parquet")
    land_in_order(live)
    jobs.flight_guarded_ingest_stream(spark, f"{scratch}/live", f"{scratch}/w", files_per_batch=1)
    shutil.copy(_part(f"{scratch}/first"), f"{live}/b.parquet")
    shutil.copy(_part(f"{scratch}/rest"), f"{live}/c.parquet")
    land_in_order(live)
    got = jobs.flight_guarded_ingest_stream(spark, f"{scratch}/live", f"{scratch}/w", files_per_batch=1)
    whole = jobs.flight_guarded_ingest_stream(spark, sf001, f"{scratch}/w1")
    cols = ["file_name", "received_at", "accepted", "flight_rows", "bad_rows"]
    assert _rows(got, cols) == _rows(whole, cols)
