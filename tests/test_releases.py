from __future__ import annotations

import pytest

from skyledger.operators.changes import ChangeRejected, Guard
from skyledger.plans.customer_merge import CUSTOMER_EMAIL_MERGE_SQL, customer_merge_release
from skyledger.sources.releases import Release, ReleaseConflict
from tests.oracle import assert_matches_sql


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def seen(spark, folder):
    release = Release(spark, folder)
    return {name: sorted(r.n for r in release.read(name).collect()) for name in release.tables}


def test_tables_change_together_or_not_at_all(spark, scratch):
    first = Release(spark, scratch)
    assert first.read("a") is None
    first.write("a", numbers(spark, 1))
    first.write("b", numbers(spark, 10))
    assert seen(spark, scratch) == {}
    assert first.publish() == 1

    # A job that ends after its first table, without publishing.
    Release(spark, scratch).write("a", numbers(spark, 2))
    assert seen(spark, scratch) == {"a": [1], "b": [10]}

    refused = Release(spark, scratch)
    written = refused.write("a", numbers(spark, 3, -1))
    with pytest.raises(ChangeRejected, match="below zero"):
        refused.publish([Guard("sign", "below zero", written.where("n < 0"))])
    assert seen(spark, scratch) == {"a": [1], "b": [10]}

    one_table = Release(spark, scratch)
    one_table.write("b", numbers(spark))
    assert one_table.publish() == 2
    assert seen(spark, scratch) == {"a": [1], "b": []}


def test_the_slower_of_two_jobs_fails(spark, scratch):
    slow, fast = Release(spark, scratch), Release(spark, scratch)
    slow.write("a", numbers(spark, 1))
    fast.write("a", numbers(spark, 2))
    fast.publish()
    with pytest.raises(ReleaseConflict):
        slow.publish()
    assert seen(spark, scratch) == {"a": [2]}


def test_merged_customers_and_their_tickets_are_released_together(spark, sf0001, scratch):
    merged = customer_merge_release(spark, sf0001, folder=scratch)
    assert_matches_sql(merged, CUSTOMER_EMAIL_MERGE_SQL, sf0001)
    again = customer_merge_release(spark, sf0001, folder=scratch)
    assert again.where("merged_customers > 0").count() == 0
    assert again.drop("merged_customers").exceptAll(merged.drop("merged_customers")).isEmpty()
    assert Release(spark, scratch).number == 2
