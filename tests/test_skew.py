"""Hot keys split over buckets give the same results as the plain operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linejoin.operators.grouping import carry_first_in_group, cogroup_by_key, cogroup_in_blocks, orders_and_products
from linejoin.operators.joins import inner_join, left_lookup_join, salted_join
from linejoin.operators.skew import BUCKET, hot_keys, salt_dimension, salt_facts
from linejoin.schemas import DETAIL_COLUMNS, KEEP_ORDER
from tests.oracle import assert_same_rows, spark_rows

ORDER_SCHEMA = "id int, order_date string, pid int, num int"
PRODUCT_SCHEMA = "pid int, name string, price int"


def skewed(spark):
    """Orders where pid 7 and the null pid are hot and one row is copied many times."""
    orders = [(i, "20240101", 7, 1) for i in range(60)]
    orders += [(5, "20240101", 7, 1)] * 40
    orders += [(i, None, None, 2) for i in range(30)]
    orders += [(i, "20240102", i % 5, None) for i in range(20)]
    orders += [(-1, "x", 9, 0), (3, "20240103", 123, 1)]
    products = [(7, "lamp", 25), (7, "Lamp", 30), (7, "lamp", None), (1, None, 5), (1, "a", None)]
    products += [(2, "cup", 3), (2, "cup", 3), (9, "rug", 90), (-4, "vase", 1)]
    return spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(products, PRODUCT_SCHEMA)


def test_hot_keys_finds_only_keys_over_the_bound(spark):
    orders, _ = skewed(spark)
    hot = {r["pid"]: r["_n_buckets"] for r in hot_keys(orders, "pid", 25).collect()}
    assert hot == {7: 4, None: 2}


def test_salting_spreads_copies_of_one_row(spark):
    orders, products = skewed(spark)
    hot = hot_keys(orders, "pid", 25)
    buckets = salt_facts(orders, "pid", hot).where(F.col("pid") == 7).groupBy(BUCKET).count().collect()
    assert len(buckets) == 4 and max(r["count"] for r in buckets) < 100
    repeated = salt_dimension(products, "pid", hot).where(F.col("pid") == 7).count()
    assert repeated == 3 * 4


def test_salted_joins_equal_plain_joins(spark):
    orders, products = skewed(spark)
    for how in ("inner", "left"):
        plain = orders.join(products, "pid", how).select(*DETAIL_COLUMNS)
        salted = salted_join(orders, products, "pid", how, rows_per_bucket=10).select(*DETAIL_COLUMNS)
        assert_same_rows(spark_rows(salted), spark_rows(plain))


def test_joins_fall_back_to_salting_past_the_broadcast_limit(spark):
    orders, products = skewed(spark)
    small = inner_join(orders, products, "pid", select=DETAIL_COLUMNS)
    large = inner_join(orders, products, "pid", select=DETAIL_COLUMNS, limit=1, rows_per_bucket=10)
    assert_same_rows(spark_rows(large), spark_rows(small))
    small = left_lookup_join(orders, products, "pid", KEEP_ORDER, select=DETAIL_COLUMNS)
    large = left_lookup_join(orders, products, "pid", KEEP_ORDER, select=DETAIL_COLUMNS, limit=1, rows_per_bucket=10)
    assert_same_rows(spark_rows(large), spark_rows(small))
    assert large.count() == orders.count()


def test_left_lookup_keeps_least_name_then_price(spark):
    orders, products = skewed(spark)
    rows = left_lookup_join(orders, products, "pid", KEEP_ORDER, select=DETAIL_COLUMNS).collect()
    kept = {r["pid"]: (r["name"], r["price"]) for r in rows}
    assert kept[7] == ("Lamp", 30)
    assert kept[1] == ("a", None)
    assert kept[None] == (None, None) and kept[123] == (None, None)


def test_carry_first_with_split_keys_equals_left_lookup(spark):
    orders, products = skewed(spark)
    expected = left_lookup_join(orders, products, "pid", KEEP_ORDER, select=DETAIL_COLUMNS)
    tagged = orders_and_products(orders, products)
    for per_bucket in (10, 1000):
        carried = carry_first_in_group(tagged, rows_per_bucket=per_bucket)
        assert_same_rows(spark_rows(carried), spark_rows(expected))


@pytest.mark.parametrize("rows_per_block", [1, 10, 1000])
def test_blocks_of_a_key_add_up_to_its_one_row(spark, rows_per_block):
    orders, products = skewed(spark)
    tagged = orders_and_products(orders, products)
    whole = {r["pid"]: r for r in cogroup_by_key(tagged).collect()}
    parts = cogroup_in_blocks(tagged, rows_per_block=rows_per_block).orderBy("part").collect()
    assert len(whole) == tagged.select("pid").distinct().count()
    assert sum(r["n_orders"] * r["n_products"] for r in whole.values() if r["pid"] is not None) == orders.join(products, "pid").count()
    for pid, row in whole.items():
        own = [p for p in parts if p["pid"] == pid]
        assert [p["part"] for p in own] == list(range(len(own)))
        assert all(p["n_orders"] + p["n_products"] == rows_per_block for p in own[:-1])
        for side in ("orders", "products"):
            assert [x for p in own for x in p[side]] == row[side]
            assert sum(p[f"n_{side}"] for p in own) == row[f"n_{side}"] == len(row[side])
    assert [p["name"] for p in whole[7]["products"]] == ["Lamp", "lamp", "lamp"]
