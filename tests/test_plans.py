"""Physical plans: what is broadcast, what is shuffled, what is pruned."""

from __future__ import annotations

import pytest

from linejoin.operators.joins import broadcast_join, joins_by_part, materialize_lookup, one_row_per_key
from linejoin.operators.routing import route_by_path
from linejoin.plans import records
from linejoin.schemas import DETAIL_COLUMNS, KEEP_ORDER
from linejoin.sources.lines import scan_text_dir
from linejoin.sources.records import read_orders, read_products
from tests.oracle import assert_same_rows, spark_rows
from tests.text_fixtures import make_input, write_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [records.broadcast_inner_join, records.broadcast_left_join])
def test_map_side_joins_never_shuffle_the_orders(spark, small_dir, query):
    text = plan(query(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("how", ["inner", "left"])
def test_map_side_join_in_parts_gives_equal_rows_without_a_shuffle(spark, odd_dir, how):
    orders, products = read_orders(spark, odd_dir), read_products(spark, odd_dir)
    products = products if how == "inner" else one_row_per_key(products, "pid", KEEP_ORDER)
    lookup = materialize_lookup(products, limit=20_000)
    parts = joins_by_part(orders, lookup, "pid", how)
    assert len(parts) > 2
    for part in parts:
        text = plan(part)
        assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text and "SortMergeJoin" not in text
    whole = broadcast_join(orders, products, "pid", how, DETAIL_COLUMNS)
    assert_same_rows(spark_rows(broadcast_join(orders, products, "pid", how, DETAIL_COLUMNS, limit=20_000)), spark_rows(whole))


def test_no_python_in_the_join_plans(spark, small_dir):
    for query in (records.left_lookup, records.inner_join_records, records.carry_first_in_group):
        text = plan(query(spark, small_dir))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_path_routing_skips_unrelated_files(spark, scratch_dir):
    folder = make_input(scratch_dir)
    write_lines(folder, "notes.txt", ["a b c", "1 2 3 4"])
    routed = route_by_path(scan_text_dir(spark, folder))
    kinds = [r["kind"] for r in routed.collect()]
    assert kinds.count("order") == 7 and kinds.count("product") == 6
    scan = routed._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2


def test_record_scans_read_only_needed_columns(spark, small_dir):
    text = plan(records.hot_pid_report(spark, small_dir))
    assert "ReadSchema: struct<pid:int>" in text
    assert "order_date" not in text


def test_left_job_moves_orders_only_for_the_output_sort(spark, small_dir):
    from linejoin.operators.parsing import parse_typed_lines
    from linejoin.plans.left_job import enrich, key_summary, product_dimension
    from linejoin.sources.lines import read_line_tables

    parsed = parse_typed_lines(read_line_tables(spark, small_dir))
    detail = enrich(parsed, product_dimension(key_summary(parsed).checkpoint(eager=True)))
    text = plan(detail)
    assert "BroadcastHashJoin" in text
    assert "Exchange" not in text.replace("BroadcastExchange", "")
