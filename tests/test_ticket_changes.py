from __future__ import annotations

import datetime as dt
import os

import pytest

from skyledger.plans import ticket_changes as tc
from skyledger.schema import TICKET_COLUMNS
from skyledger.tables import Tables
from tests.oracle import run_duckdb


def replay(root: str):
    """Apply the feed one change at a time, in change_id order."""
    tickets = run_duckdb("SELECT DISTINCT * FROM tickets", root)
    changes = run_duckdb("SELECT DISTINCT change_id, operation, before, after FROM ticket_changes ORDER BY change_id", root)
    state = {r["ticket_id"]: r for r in tickets.to_dict("records")}
    skipped = set()
    for c in changes.itertuples():
        before, after = c.before, c.after
        needs = {"INSERT": (after,), "DELETE": (before,), "UPDATE": (before, after)}.get(c.operation, (None,))
        if any(img is None or img["ticket_id"] is None for img in needs):
            skipped.add(c.change_id)
            continue
        if c.operation == "INSERT":
            if after["ticket_id"] in state:
                skipped.add(c.change_id)
            else:
                state[after["ticket_id"]] = dict(after)
        elif c.operation == "DELETE":
            if before["ticket_id"] in state:
                del state[before["ticket_id"]]
            else:
                skipped.add(c.change_id)
        else:
            src, dst = before["ticket_id"], after["ticket_id"]
            if src in state and (dst == src or dst not in state):
                del state[src]
                state[dst] = dict(after)
            else:
                skipped.add(c.change_id)
    return state, skipped


def _norm(v):
    if v is None or v != v:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.datetime):
        return v.date()
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_matches_sequential_replay(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = Tables(spark, root)
    new, skipped = tc.apply_ticket_changes(t.tickets, t.ticket_changes)
    want, want_skipped = replay(root)
    got_rows = new.collect()
    ids = [r.ticket_id for r in got_rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(want)
    for r in got_rows:
        expect = want[r.ticket_id]
        assert tuple(_norm(r[c]) for c in TICKET_COLUMNS) == tuple(_norm(expect[c]) for c in TICKET_COLUMNS)
    assert {r.change_id for r in skipped.collect()} == want_skipped


def test_rewrite_chain(spark):
    """An update moving ticket 1 to id 2, then an insert of 1 again, then a delete of 2."""
    schema = "change_id long, operation string, before struct<" + ",".join(
        f"{c}:{t}" for c, t in [("ticket_id", "bigint"), ("final_price", "decimal(10,2)")]) + ">, after struct<ticket_id:bigint,final_price:decimal(10,2)>"
    from decimal import Decimal as D

    changes = spark.createDataFrame([
        (1, "UPDATE", (1, D("10.00")), (2, D("11.00"))),
        (2, "INSERT", None, (1, D("12.00"))),
        (3, "DELETE", (2, D("11.00")), None),
        (4, "DELETE", (2, D("11.00")), None),
        (5, "UPDATE", (7, D("1.00")), (7, D("2.00"))),
    ], schema)
    from pyspark.sql import functions as F

    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in tc.TICKETS.fields if f.name not in ("ticket_id", "final_price")]
    full = changes.select(
        "change_id", "operation",
        F.when(F.col("before").isNotNull(), F.struct(*[
            (F.col(f"before.{f.name}") if f.name in ("ticket_id", "final_price") else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in tc.TICKETS.fields])).alias("before"),
        F.when(F.col("after").isNotNull(), F.struct(*[
            (F.col(f"after.{f.name}") if f.name in ("ticket_id", "final_price") else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in tc.TICKETS.fields])).alias("after"),
    )
    tickets = spark.createDataFrame([(1, D("10.00")), (7, D("1.00"))], "ticket_id long, final_price decimal(10,2)").select(
        "ticket_id", *cols[:9], "final_price", *cols[9:]).select(*TICKET_COLUMNS)
    new, skipped = tc.apply_ticket_changes(tickets, full)
    assert sorted((r.ticket_id, str(r.final_price)) for r in new.collect()) == [(1, "12.00"), (7, "2.00")]
    assert [r.change_id for r in skipped.collect()] == [4]


def test_daily_batches_match_sql(spark, sf001):
    from tests.oracle import assert_matches_sql

    assert_matches_sql(tc.daily_change_batches_guarded(spark, sf001), tc.DAILY_CHANGE_BATCHES_GUARDED_SQL, sf001)


def test_rejected_days_change_nothing(spark, sf001, scratch):
    t = Tables(spark, sf001)
    batches = tc.apply_day_batches(t, f"{scratch}/tickets", f"{scratch}/rejected")
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.count() == batches.where("not accepted").count()
    assert rejected.where("first_violation is null").count() == 0
    # Changes of rejected days leave no trace: their inserted tickets are absent.
    bad_days = rejected.select("batch_date")
    from pyspark.sql import functions as F

    inserted = (
        t.ticket_changes.where("operation = 'INSERT'")
        .withColumn("batch_date", F.to_date("changed_at"))
        .join(bad_days, "batch_date", "left_semi")
        .select(F.col("after.ticket_id").alias("ticket_id"))
    )
    written = spark.read.parquet(f"{scratch}/tickets")
    assert written.join(inserted, "ticket_id", "left_semi").count() == 0


def test_block_split_matches_single_block(spark, monkeypatch):
    """Tiny blocks (every change its own block) give the same result as one block per ticket."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = Tables(spark, root)
    whole_rows, whole_skips = tc.apply_ticket_changes(t.tickets, t.ticket_changes)
    want = (sorted(map(tuple, whole_rows.collect()), key=repr), sorted(r.change_id for r in whole_skips.collect()))
    monkeypatch.setattr(tc, "BLOCK", 1)
    rows, skips = tc.apply_ticket_changes(t.tickets, t.ticket_changes)
    got = (sorted(map(tuple, rows.collect()), key=repr), sorted(r.change_id for r in skips.collect()))
    assert got == want


def test_linked_tickets_are_replayed_once_for_both_results(spark, sf0001):
    t = Tables(spark, sf0001)
    for result in tc.apply_ticket_changes(t.tickets, t.ticket_changes):
        assert "MapIn" not in result._jdf.queryExecution().executedPlan().toString()
