"""Properties of the joins on random small tables with hot keys, nulls and copies."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linejoin.operators.grouping import carry_first_in_group, cogroup_by_key, orders_and_products
from linejoin.operators.joins import inner_join, left_lookup_join
from linejoin.operators.profiling import join_fanout_per_key
from linejoin.schemas import DETAIL_COLUMNS, KEEP_ORDER
from tests.oracle import assert_same_rows, spark_rows

keys = st.one_of(st.none(), st.sampled_from([-3, 0, 1, 2, 7, 100017]))
names = st.one_of(st.none(), st.sampled_from(["lamp", "Lamp", "lantern", "", "tray,oak", "ä"]))
ints = st.one_of(st.none(), st.integers(-5, 50))
order_rows = st.lists(st.tuples(ints, st.sampled_from(["20240101", None]), keys, ints), max_size=40)
product_rows = st.lists(st.tuples(keys.filter(lambda k: k is not None), names, ints), max_size=12)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, orders, products):
    o = spark.createDataFrame(orders, "id int, order_date string, pid int, num int")
    p = spark.createDataFrame(products, "pid int, name string, price int")
    return o, p


@SETTINGS
@given(order_rows, product_rows)
def test_left_lookup_keeps_every_order_once_and_equals_the_window_form(spark, orders, products):
    o, p = frames(spark, orders + orders[:5] * 3, products)
    looked = left_lookup_join(o, p, "pid", KEEP_ORDER, select=DETAIL_COLUMNS)
    assert looked.count() == o.count()
    assert_same_rows(spark_rows(looked.select("id", "order_date", "pid", "num")), spark_rows(o))
    carried = carry_first_in_group(orders_and_products(o, p), rows_per_bucket=3)
    assert_same_rows(spark_rows(carried), spark_rows(looked))
    salted = left_lookup_join(o, p, "pid", KEEP_ORDER, select=DETAIL_COLUMNS, limit=1, rows_per_bucket=3)
    assert_same_rows(spark_rows(salted), spark_rows(looked))


@SETTINGS
@given(order_rows, product_rows)
def test_inner_join_size_is_the_sum_of_fanouts(spark, orders, products):
    o, p = frames(spark, orders, products)
    joined = inner_join(o, p, "pid", select=DETAIL_COLUMNS)
    fanout = join_fanout_per_key(o, p).agg(F.coalesce(F.sum("n_pairs"), F.lit(0))).first()[0]
    assert joined.count() == fanout
    grouped = cogroup_by_key(orders_and_products(o, p))
    pairs = grouped.agg(F.coalesce(F.sum(F.col("n_orders") * F.col("n_products")), F.lit(0))).first()[0]
    assert pairs == fanout
    salted = inner_join(o, p, "pid", select=DETAIL_COLUMNS, limit=1, rows_per_bucket=3)
    assert_same_rows(spark_rows(salted), spark_rows(joined))
