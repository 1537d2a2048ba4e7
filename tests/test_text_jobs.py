"""The left and inner join jobs on small text files: golden output and edge cases."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linejoin.operators.parsing import MalformedInputError
from linejoin.plans.inner_job import run_inner_join_job
from linejoin.plans.left_job import run_left_join_job
from linejoin.plans.tables import run_join_to_table
from linejoin.sinks.table import drop_text_table, register_text_table
from linejoin.sinks.text import write_key_sharded
from linejoin.sources.lines import scan_text_dir
from tests.text_fixtures import INNER_OUTPUT, LEFT_OUTPUT, make_input, read_output


def run_left(spark, folder, out, **kw):
    return run_left_join_job(spark, scan_text_dir(spark, folder), out, **kw)


def run_inner(spark, folder, out, **kw):
    return run_inner_join_job(spark, scan_text_dir(spark, folder), out, **kw)


def test_left_job_golden_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    run = run_left(spark, make_input(scratch_dir), out)
    assert read_output(out) == LEFT_OUTPUT
    assert run.counts["n_unmatched"] == 1 and run.counts["n_sentinel"] == 1


def test_inner_job_golden_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    run_inner(spark, make_input(scratch_dir), out)
    assert read_output(out) == INNER_OUTPUT


def left_pid(line: str) -> int:
    return int(line.split(" ")[2])


def inner_pid(line: str) -> bytes:
    return line.split("\t", 1)[1].split(" ")[1].encode()


FAILS = "fails"

# (file, added line, left job result, inner job result). A result is FAILS,
# or (lines added, lines removed) relative to the golden output.
EDGE_CASES = [
    ("order.txt", "", FAILS, ([], [])),
    ("order.txt", " ", FAILS, FAILS),
    ("order.txt", "106  20200404 1 1", (["106 20200404 1 kettle 40 1"], []), ([], [])),
    ("order.txt", "106\t20200404\t1\t1", (["106 20200404 1 kettle 40 1"], []), FAILS),
    ("order.txt", "106 20200404 1", ([], []), FAILS),
    ("order.txt", "106 20200404 1 1 gift", FAILS, (["106\t20200404 1 kettle 40 1"], [])),
    ("product.txt", "5 tea pot 12", FAILS, (["104\t20200402 5 tea pot 4"], [])),
    ("product.txt", "5 phone 11 700", (["5 phone 11 vase 15 700"], []), (["104\t20200402 5 phone 11 4"], [])),
    ("product.txt", "5 tray 19.99", FAILS, (["104\t20200402 5 tray 19.99 4"], [])),
    ("order.txt", "2147483648 20200404 1 1", FAILS, (["2147483648\t20200404 1 kettle 40 1"], [])),
    (
        "product.txt",
        "5 tray,oak 12",
        (["104 20200402 5 tray,oak 12 4"], ["104 20200402 5 NULL NULL 4"]),
        (["104\t20200402 5 tray,oak 12 4"], []),
    ),
    ("order.txt", "106 20200404 -3 1", (["106 20200404 -3 NULL NULL 1"], []), ([], [])),
    ("notes.txt", "106 20200404 1 1", (["106 20200404 1 kettle 40 1"], []), ([], [])),
    # Non-ASCII digits are not an int (made-up line for the test).
    ("order.txt", "106 20200404 ١ 1", FAILS, ([], [])),
]


def expected_lines(golden, change):
    added, removed = change
    c = Counter(golden)
    c.update(added)
    c.subtract(removed)
    return c


@pytest.mark.parametrize("file,line,left,inner", EDGE_CASES)
def test_edge_case(spark, scratch_dir, file, line, left, inner):
    folder = make_input(scratch_dir, {file: [line]})
    for job, result, golden, key in (
        (run_left, left, LEFT_OUTPUT, left_pid),
        (run_inner, inner, INNER_OUTPUT, inner_pid),
    ):
        out = os.path.join(scratch_dir, f"out-{job.__name__}")
        if result == FAILS:
            with pytest.raises(MalformedInputError):
                job(spark, folder, out)
            assert not os.path.exists(out), "a failed strict run must write nothing"
            continue
        job(spark, folder, out)
        lines = read_output(out)
        assert Counter(lines) == +expected_lines(golden, result)
        assert [key(x) for x in lines] == sorted(key(x) for x in lines)


def test_malformed_lines_are_quarantined_when_dropped(spark, scratch_dir):
    folder = make_input(scratch_dir, {"order.txt": ["106 20200404 1 1 gift", ""]})
    out, quarantine = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "bad")
    lines = scan_text_dir(spark, folder, line_numbers=True)
    run = run_left_join_job(spark, lines, out, quarantine_path=quarantine, on_malformed="drop")
    assert read_output(out) == LEFT_OUTPUT
    bad = {(r["line"], r["line_no"], r["n_tokens"], r["reason"]) for r in spark.read.parquet(quarantine).collect()}
    assert bad == {("106 20200404 1 1 gift", 8, 5, "token_count"), ("", 9, 0, "token_count")}
    assert all(r["file_path"].endswith("order.txt") for r in spark.read.parquet(quarantine).collect())
    assert run.counts["n_malformed"] == 2 and run.counts["strict_fails"]


def test_folder_named_after_orders_misroutes_unless_routing_by_name(spark, scratch_dir):
    folder = make_input(scratch_dir, sub="orders")
    with pytest.raises(MalformedInputError):
        run_inner(spark, folder, os.path.join(scratch_dir, "a"))
    run_inner(spark, folder, os.path.join(scratch_dir, "b"), match_on="file_name")
    assert read_output(os.path.join(scratch_dir, "b")) == INNER_OUTPUT
    run_left(spark, folder, os.path.join(scratch_dir, "c"))
    assert read_output(os.path.join(scratch_dir, "c")) == LEFT_OUTPUT


def test_existing_output_folder_is_refused(spark, scratch_dir):
    folder = make_input(scratch_dir)
    out = os.path.join(scratch_dir, "out")
    run_left(spark, folder, out)
    with pytest.raises(FileExistsError):
        run_left(spark, folder, out)
    with pytest.raises(FileExistsError):
        run_inner(spark, folder, out)
    assert read_output(out) == LEFT_OUTPUT


def test_very_long_name_passes_through_both_jobs(spark, scratch_dir):
    name = "x" * 70_000
    folder = make_input(scratch_dir, {"product.txt": [f"5 {name} 12"]})
    run_left(spark, folder, os.path.join(scratch_dir, "l"))
    run_inner(spark, folder, os.path.join(scratch_dir, "i"))
    assert f"104 20200402 5 {name} 12 4" in read_output(os.path.join(scratch_dir, "l"))
    assert f"104\t20200402 5 {name} 12 4" in read_output(os.path.join(scratch_dir, "i"))


def test_single_file_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    run_left(spark, make_input(scratch_dir), out, single_file=True)
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1
    assert read_output(out) == LEFT_OUTPUT


def test_join_to_table_types_and_null_marker(spark, scratch_dir):
    folder = make_input(scratch_dir)
    out = os.path.join(scratch_dir, "out")
    table = run_join_to_table(spark, scan_text_dir(spark, folder), out, "detail_default")
    rows = {r["id"]: tuple(r) for r in table.collect()}
    assert rows[104] == (104, "20200402", "5", "NULL", None, 4)
    assert rows[105] == (105, "20200403", "7", "mug", 6, 6)
    assert dict(table.dtypes) == {
        "id": "int", "order_date": "string", "pid": "string", "name": "string", "price": "int", "num": "int"
    }
    nulls = register_text_table(spark, "detail_nulls", out, null_token="NULL")
    assert {r["id"]: tuple(r) for r in nulls.collect()}[104] == (104, "20200402", "5", None, None, 4)
    assert spark.sql("SELECT count(*) FROM detail_default WHERE price IS NULL").first()[0] == 1
    drop_text_table(spark, "detail_default")
    drop_text_table(spark, "detail_nulls")
    assert read_output(out) == LEFT_OUTPUT, "dropping the table must keep its files"


def test_inner_output_does_not_fit_the_detail_table(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    run_inner(spark, make_input(scratch_dir), out)
    rows = register_text_table(spark, "inner_as_detail", out).collect()
    assert all(r["id"] is None and r["num"] is None for r in rows)
    drop_text_table(spark, "inner_as_detail")


def test_detail_table_keeps_every_line(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "detail")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("1 d 7 a 5 2\n\n   \n+7 d 007 \\N 19.99 3 extra\n1\td 7 a 5 2\n")
    rows = [tuple(r) for r in register_text_table(spark, "detail_lines", folder).collect()]
    assert sorted(rows, key=repr) == sorted(
        [
            (1, "d", "7", "a", 5, 2),
            (None, None, None, None, None, None),
            (None, None, None, None, None, None),
            (7, "d", "007", None, None, 3),
            (None, "7", "a", "5", 2, None),
        ],
        key=repr,
    )
    drop_text_table(spark, "detail_lines")


def test_key_sharded_export_puts_negative_keys_in_their_shard(spark, scratch_dir):
    df = spark.createDataFrame(
        [(106, "20200404", -3, None, None, 1), (101, "20200401", 1, "kettle", 40, 2), (7, "d", None, None, None, 1)],
        "id int, order_date string, pid int, name string, price int, num int",
    )
    out = os.path.join(scratch_dir, "shards")
    write_key_sharded(df, "pid", 4, out)
    back = {r["id"]: r["shard"] for r in spark.read.parquet(out).collect()}
    assert back == {106: 1, 101: 1, 7: None}
    assert sorted(p for p in os.listdir(out) if p.startswith("shard=")) == [
        "shard=1",
        "shard=__HIVE_DEFAULT_PARTITION__",
    ]


def test_strict_inner_run_keeps_its_quarantine(spark, scratch_dir):
    folder = make_input(scratch_dir, {"order.txt": ["106 20200404 1"]})
    out, bad = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "bad")
    with pytest.raises(MalformedInputError):
        run_inner(spark, folder, out, quarantine_path=bad)
    assert not os.path.exists(out)
    rows = spark.read.parquet(bad).collect()
    assert [(r["line"], r["kind"], r["n_fields"]) for r in rows] == [("106 20200404 1", "order", 3)]


def test_clean_left_run_writes_an_empty_quarantine(spark, scratch_dir):
    out, bad = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "bad")
    run = run_left(spark, make_input(scratch_dir), out, quarantine_path=bad)
    assert run.counts["n_malformed"] == 0
    assert spark.read.parquet(bad).count() == 0
    assert read_output(out) == LEFT_OUTPUT


def test_text_folder_lines_are_numbered_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "many")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        lines = [f"{f} line {i} " + "x" * (i % 7) for i in range(400)] + ["", "  "]
        with open(os.path.join(folder, f"part-{f}.txt"), "w") as out:
            out.write("".join(line + "\n" for line in lines))
        expected.update({(f"part-{f}.txt", i + 1): line for i, line in enumerate(lines)})
    # Small splits, so every file is read in many pieces.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = scan_text_dir(spark, folder, line_numbers=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r["file_name"], r["line_no"]): r["line"] for r in rows} == expected
    assert len(rows) == len(expected)


def test_numbering_survives_other_splits_between_building_and_running(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "large")
    os.makedirs(folder)
    n = 800_000
    with open(os.path.join(folder, "part-0.txt"), "w") as out:
        out.writelines(f"{i} {'x' * 43}\n" for i in range(1, n + 1))
    lines = scan_text_dir(spark, folder, line_numbers=True)
    spark.conf.set("spark.sql.files.minPartitionNum", "64")
    try:
        right = lines.where(F.col("line_no") == F.split("line", " ")[0].cast("int")).count()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert right == n


def test_the_word_null_in_a_date_or_a_priced_name_reads_back(spark, scratch_dir):
    from linejoin.plans.left_job import read_details

    folder = os.path.join(scratch_dir, "written")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w") as out:
        out.write("5 NULL 7 NULL NULL 1\n6 20240101 8 NULL 25 2\n")
    rows = sorted(tuple(r) for r in read_details(spark, folder).collect())
    assert rows == [(5, "NULL", 7, None, None, 1), (6, "20240101", 8, "NULL", 25, 2)]


def test_left_run_removes_its_parsed_copy(spark, scratch_dir):
    from pathlib import Path

    from linejoin.session import checkpoint_dir

    base = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(base.glob("linejoin-left-parsed-*"))
    run_left(spark, make_input(scratch_dir), os.path.join(scratch_dir, "out"))
    with pytest.raises(MalformedInputError):
        run_left(spark, make_input(scratch_dir, {"order.txt": [""]}, sub="in2"), os.path.join(scratch_dir, "out2"))
    assert set(base.glob("linejoin-left-parsed-*")) == before


def test_scratch_removal_refuses_other_paths(spark, scratch_dir):
    from linejoin.session import remove_scratch

    with pytest.raises(ValueError):
        remove_scratch(spark, scratch_dir)
    assert os.path.isdir(scratch_dir)
