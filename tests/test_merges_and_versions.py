"""Customer merges, ticket versions and maintenance intervals."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.plans import customer_merge, maintenance, versions
from skyledger.plans.sales import unique_tickets
from skyledger.schema import TICKET_COLUMNS
from skyledger.tables import Tables
from tests.oracle import assert_matches_sql

CASES = [
    (customer_merge.customer_email_merge, customer_merge.CUSTOMER_EMAIL_MERGE_SQL),
    (customer_merge.customer_merge_audit, customer_merge.CUSTOMER_MERGE_AUDIT_SQL),
    (versions.ticket_versions, versions.TICKET_VERSIONS_SQL),
    (maintenance.plane_maintenance_intervals, maintenance.PLANE_MAINTENANCE_INTERVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_merging_again_changes_nothing(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    paths = [os.path.join(scratch, n) for n in ("customers", "tickets")]
    first = customer_merge.customer_email_merge(tables, customers_target=paths[0], tickets_target=paths[1])
    totals = first.agg(F.sum("merged_customers"), F.count("*")).first()
    assert totals[0] > 0 and sum(totals) == tables.customers.count()
    merged = tables.with_tables(customers=spark.read.parquet(paths[0]), tickets=spark.read.parquet(paths[1]))
    again = customer_merge.customer_email_merge(merged)
    assert again.where("merged_customers > 0").isEmpty() and again.drop("merged_customers").exceptAll(first.drop("merged_customers")).isEmpty()
    assert customer_merge.customer_merge_audit(merged, table="merge_again").isEmpty()
    spark.sql("DROP TABLE merge_again")


def test_versions_do_not_depend_on_the_blocks(spark, sf0001):
    whole = Counter(map(tuple, versions.ticket_versions(spark, sf0001).collect()))
    assert Counter(map(tuple, versions.ticket_versions(spark, sf0001, block=3).collect())) == whole
    current = Counter(row[0] for row in whole if row[-3] is None)
    assert set(current.values()) == {1}


def test_no_task_holds_all_tickets_it_reads(spark, sf0001):
    plan = unique_tickets(Tables(spark, sf0001).tickets, TICKET_COLUMNS)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Sort" not in plan[plan.index("Exchange hashpartitioning"):]


def test_intervals_hold_all_dated_flights(spark, sf0001):
    t = Tables(spark, sf0001)
    dated = t.flights.where("date is not null").join(t.planes, "plane_id", "left_semi").count()
    assert maintenance.plane_maintenance_intervals(t).agg(F.sum("flights")).first()[0] == dated
