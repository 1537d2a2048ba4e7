"""Tables by month, sales, audits and repairs on small invented inputs."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linejoin.operators.parsing import parse_typed_lines
from linejoin.plans.audits import disagreements, late_lines
from linejoin.plans.backfill import run_backfill_job
from linejoin.plans.resent import run_resent_orders_job
from linejoin.plans.sales import bought_together, monthly_sales, revenue_classes
from linejoin.plans.tables import publish_by_month
from linejoin.schemas import LINE_SCHEMA
from linejoin.sources.lines import scan_text_dir
from tests.text_fixtures import make_input, read_output


def lines_of(spark, files: dict[str, list[str]]):
    rows = [(i, path, n, line) for i, (path, n, line) in enumerate((p, n, x) for p, found in files.items() for n, x in enumerate(found, 1))]
    return spark.createDataFrame(rows, LINE_SCHEMA)


PRODUCTS = ["1 lamp 2147483647", "2 cup 3", "2 mug 1", "5 NULL 7"]


def test_another_session_reads_one_month_without_the_others(spark, scratch_dir):
    extra = {"order.txt": ["7 2020-05-01 1 1", "8 2020/05/31 99 1", "9 20200231 1 1", "9 x 5 1"], "product.txt": ["5 NULL 7"]}
    publish_by_month(spark, scan_text_dir(spark, make_input(scratch_dir, extra)), "detail_by_month")
    table = spark.newSession().table("detail_by_month")
    may = table.where("month = '2020-05'")
    assert sorted((r["id"], r["name"]) for r in may.collect()) == [(7, "kettle"), (8, None)]
    assert may.inputFiles() and all("month=2020-05" in f for f in may.inputFiles())
    assert len(table.inputFiles()) > len(may.inputFiles())
    undated = table.where("month is null").collect()
    assert sorted((r["date_text"], r["order_date"], r["name"]) for r in undated) == [("20200231", None, "kettle"), ("x", None, "NULL")]
    assert table.count() == 6 + 4
    spark.sql("DROP TABLE detail_by_month")


def test_sales_add_up_at_every_level(spark):
    orders = ["1 20240101 1 2147483647", "1 2024-01-31 1 2147483647", "2 2024/02/01 2 4", "3 never 2 1", "4 20240101 9 5", "-1 20240101 2 9"]
    lines = parse_typed_lines(lines_of(spark, {"a": PRODUCTS + orders}))
    found = {(r["level"], r["month"], r["pid"]): tuple(r)[3:] for r in monthly_sales(lines).collect()}
    big = Decimal(2 * 2147483647**2)
    assert found == {
        ("product", "2024-01", 1): ("lamp", 2, 2 * 2147483647, big, 0), ("product", "2024-02", 2): ("cup", 1, 4, 12, 0),
        ("product", None, 2): ("cup", 1, 1, 3, 0), ("product", "2024-01", 9): (None, 1, 5, 0, 1),
        ("month", "2024-01", None): (None, 3, 2 * 2147483647 + 5, big, 1), ("month", "2024-02", None): (None, 1, 4, 12, 0),
        ("month", None, None): (None, 1, 1, 3, 0), ("total", None, None): (None, 5, 2 * 2147483647 + 10, big + 15, 1),
    }
    split = {tuple(r) for r in monthly_sales(lines, limit=1).collect()}
    assert split == {(*k, *v) for k, v in found.items()}


def test_no_orders_still_have_a_total(spark):
    found = monthly_sales(parse_typed_lines(lines_of(spark, {"a": PRODUCTS}))).collect()
    assert [tuple(r) for r in found] == [("total", None, None, None, 0, 0, 0, 0)]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_late_lines_look_back_over_the_whole_file(spark, block):
    day = "1 202401{:02} 7 1".format
    files = {"a": [day(5), day(9), "a note", day(9), "1 2024-01-08 7 1", "1 soon 7 1", day(3), day(9), day(10)], "b": [day(1), day(2)], "c": [day(2), day(1)]}
    found = late_lines(lines_of(spark, files), block).select("file_path", "line_no", "days_late").collect()
    assert sorted(map(tuple, found)) == [("a", 5, 1), ("a", 7, 6), ("c", 2, 1)]


@pytest.mark.parametrize("limit", [1, 1 << 20])
def test_jobs_disagree_where_their_rules_differ(spark, limit):
    files = {
        "in/product": [*PRODUCTS, "07 old 1", "7 new 2"],
        "in/order": ["1 d 1 1", "2 d 2 1", "3 d 007 1", "4 d 7 1", "-1 d 1 1", "5 d 99 1", "6  d 1 1", "", "7 d +7 1", "8 d 5 1 extra", "9 d 7 01"],
        "in/notes": ["5 x 1 1"],
    }
    found = {(r["file_path"], r["left_line"]): (r["n_inner"], r["n_same"]) for r in disagreements(lines_of(spark, files), limit).collect()}
    assert found == {
        ("in/order", "2 d 2 cup 3 1"): (2, 1),  # two products with one pid
        ("in/order", "3 d 7 new 2 1"): (0, 0), ("in/order", "7 d 7 new 2 1"): (0, 0),  # keys written differently
        ("in/order", None): (1, 0),  # the left job drops id -1 and lines of five tokens
        ("in/order", "5 d 99 NULL NULL 1"): (0, 0), ("in/order", "6 d 1 lamp 2147483647 1"): (0, 0),
        ("in/order", "9 d 7 new 2 1"): (1, 0), ("in/notes", "5 x 1 lamp 2147483647 1"): (0, 0),
    }


@pytest.mark.parametrize("limit", [1, 1 << 20])
def test_repairs_change_only_lines_that_miss_a_known_product(spark, scratch_dir, limit):
    first = ["1 d 2 NULL NULL 4", " 1 d 2 NULL NULL 4", "1 d +02 NULL NULL x y", "1 d +02 NULL NULL ", "2\td 2 NULL NULL 4", "", "3 d 77 NULL NULL 1  ", "ü d 77 NULL NULL 1"]
    second = ["1 d 2 NULL 5 4", "1 d 2.0 NULL NULL 4", "1 d 5 NULL NULL 4"]
    out = os.path.join(scratch_dir, "repaired")
    status = run_backfill_job(lines_of(spark, {"part-0": first, "part-1": second}), lines_of(spark, {"p": PRODUCTS}), out, limit)
    filled = {"1 d 2 NULL NULL 4": "1 d 2 cup 3 4", "1 d +02 NULL NULL ": "1 d +02 cup 3 ", "1 d 5 NULL NULL 4": "1 d 5 NULL 7 4"}
    assert read_output(out) == [filled.get(x, x) for x in first + second]
    assert [r["status"] for r in status.orderBy("line_id").collect()] == ["filled", "kept", "kept", "filled", "kept", "kept", "kept", "open", "kept", "kept", "filled"]
    with pytest.raises(Exception, match="exist"):
        run_backfill_job(lines_of(spark, {"part-0": first}), lines_of(spark, {"p": PRODUCTS}), out)
    assert len(list(Path(scratch_dir).iterdir())) == 1


@pytest.mark.parametrize("limit", [1, 1 << 20])
def test_resent_orders_stay_once_and_their_copies_are_kept_apart(spark, scratch_dir, limit):
    files = {"b": ["1 d 7 2", "2 d 7 2", "-1 d 7 2"], "a": ["3 d 7 2", " +1  d 007 2", "1 D 7 2", "1 d 7 2"]}
    clean, surplus = (os.path.join(scratch_dir, name) for name in ("clean", "surplus"))
    found = run_resent_orders_job(spark, lines_of(spark, files), clean, surplus, limit).collect()
    assert sorted(map(tuple, found)) == [(1, "D", 7, 2, 1, 1, "a", 3), (1, "d", 7, 2, 3, 2, "a", 2), (2, "d", 7, 2, 1, 1, "b", 2), (3, "d", 7, 2, 1, 1, "a", 1)]
    apart = spark.read.parquet(surplus).select("file_path", "line_no", "id", "order_date").collect()
    assert sorted(map(tuple, apart)) == [("a", 4, 1, "d"), ("b", 1, 1, "d")]


def test_the_product_that_crosses_a_limit_is_in_the_better_class(spark):
    revenues = {1: 79, 2: 1, 3: 15, 4: 5, 5: 0, 6: -3}
    lines = [f"{pid} p{pid} 1" for pid in revenues] + [f"1 d {pid} {num}" for pid, num in revenues.items()] + ["1 d 77 9"]
    found = revenue_classes(parse_typed_lines(lines_of(spark, {"a": lines}))).orderBy("place").collect()
    assert [(r["pid"], r["running"], r["class"]) for r in found] == [(1, 79, "A"), (3, 94, "A"), (4, 99, "B"), (2, 100, "C"), (5, 100, "C"), (6, 100, "C")]


def test_pairs_count_orders_and_not_rows(spark):
    orders = [(1, 7), (1, 7), (1, 8), (1, None), (2, 8), (2, 7), (3, 9), (3, 7), (4, 9), (-1, 8), (-1, 9), (5, None)]
    found = bought_together(spark.createDataFrame(orders, "id int, pid int")).collect()
    assert sorted(map(tuple, found)) == [(7, 8, 2, 3, 2, 2 * 4 / 6), (7, 9, 1, 3, 2, 4 / 6)]
    assert bought_together(spark.createDataFrame([], "id int, pid int")).count() == 0
