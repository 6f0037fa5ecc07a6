from __future__ import annotations

import pytest

from skyledger.plans import views


def test_pages_follow_each_other(spark, sf001):
    first = [r.city_name for r in views.flights_by_city_gender(spark, sf001, n=10).collect()]
    second = [r.city_name for r in views.flights_by_city_gender_page(spark, sf001, page=2, size=5).collect()]
    assert second == first[5:10]
