from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.changes import delete, insert, update_from, update_where, with_ids
from skyledger.schema import PLANES
from skyledger.sources.files import recreate_table


@pytest.fixture()
def planes(spark):
    return spark.createDataFrame([(1, "A", 16), (2, None, 20), (3, "C", None)], "plane_id int, brand string, capacity int")


def test_insert_aligns_and_types_columns(spark, planes):
    rows = spark.createDataFrame([("9", 4)], "capacity string, plane_id long")
    change = insert("planes", planes, rows)
    got = change.result.where("plane_id = 4").first()
    assert (got.plane_id, got.brand, got.capacity) == (4, None, 9)
    assert change.result.schema == planes.schema


def test_delete_keeps_rows_whose_predicate_is_null(planes):
    change = delete("planes", planes, F.col("capacity") > 18)
    assert sorted(r.plane_id for r in change.result.collect()) == [1, 3]
    assert [r.plane_id for r in change.before.collect()] == [2]


def test_update_where_images(planes):
    change = update_where("planes", planes, F.col("brand").isNull(), {"brand": F.lit("Unknown")})
    assert [r.brand for r in change.after.collect()] == ["Unknown"]
    assert [r.brand for r in change.before.collect()] == [None]
    assert change.result.count() == 3


def test_update_from_sets_nulls_and_rejects_repeated_keys(spark, planes):
    source = spark.createDataFrame([(1, None), (3, 30)], "plane_id int, capacity int")
    change = update_from("planes", planes, source, ["plane_id"], ["capacity"])
    assert {r.plane_id: r.capacity for r in change.result.collect()} == {1: None, 2: 20, 3: 30}
    repeated = source.unionByName(source)
    with pytest.raises(Exception, match="repeats a key"):
        update_from("planes", planes, repeated, ["plane_id"], ["capacity"]).result.collect()


@pytest.mark.parametrize("key", ["id * 7 % 4999", "if(id < 4000, 5, id)", "concat('k', id % 900)", "nullif(id % 50, 0)"])
def test_ids_equal_one_global_numbering(spark, key):
    rows = spark.range(0, 5000).select(F.expr(key).alias("k"), F.col("id").alias("pos"))
    numbered = with_ids(rows, "rid", 100, ["k", "pos"])
    want = rows.withColumn("rid", F.row_number().over(Window.orderBy("k", "pos")) + 99)
    assert sorted(numbered.select("rid", "pos").collect()) == sorted(want.select("rid", "pos").collect())


def test_recreate_table_casts_to_schema(spark, scratch):
    rows = spark.createDataFrame([("7", "Brand", 12.0)], "plane_id string, brand string, capacity double")
    table = recreate_table(spark, f"{scratch}/planes", PLANES, rows)
    assert table.schema == PLANES or [f.dataType for f in table.schema] == [f.dataType for f in PLANES]
    assert tuple(table.first()) == (7, None, None, "Brand", None, 12)
    assert recreate_table(spark, f"{scratch}/planes", PLANES).count() == 0
