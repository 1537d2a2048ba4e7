"""Streaming joins: results over a stream equal the batch join, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linejoin.schemas import LINE_SCHEMA
from linejoin.streaming.joins import StreamPaths, await_all, read_output, start_inner_join_stream, start_left_join_stream
from tests.oracle import assert_same_rows, spark_rows

# Made-up order and product lines for the test, dirt included.
ORDER_BATCHES = [
    ["101 20200401 1 2", "102 20200401 10 1", "bad line", "-1 20200403 1 9"],
    ["103 20200402 2 3", "104 20200402 5 4", "103 20200402 2 3", ""],
    ["105 20200403 007 6", "106\t20200404\t1\t1", "107 20200404 +2 1 extra"],
]
PRODUCT_LINES = ["pid name price", "1 kettle 40", "2 lamp 25", "2 lantern 20", "7 mug 6", "10 rug 90", "007 cup 1"]


def lines_frame(spark, lines, start_id):
    rows = [(start_id + i, "/landing/x.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def land(spark, folder, batch_no):
    lines_frame(spark, ORDER_BATCHES[batch_no], 1000 * batch_no).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


def test_left_stream_survives_restarts_without_loss_or_repeats(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    paths = StreamPaths(
        os.path.join(scratch_dir, "out"),
        os.path.join(scratch_dir, "ckpt"),
        os.path.join(scratch_dir, "bad"),
        os.path.join(scratch_dir, "bad-ckpt"),
    )
    products = lines_frame(spark, PRODUCT_LINES, 0)
    for batch_no in range(len(ORDER_BATCHES)):
        land(spark, landing, batch_no)
        await_all(start_left_join_stream(stream(spark, landing), products, paths))
    # A restart with nothing new must not write anything again.
    await_all(start_left_join_stream(stream(spark, landing), products, paths))
    got = spark_rows(read_output(spark, paths))
    expected = [
        (101, "20200401", 1, "kettle", 40, 2),
        (102, "20200401", 10, "rug", 90, 1),
        (103, "20200402", 2, "lamp", 25, 3),
        (103, "20200402", 2, "lamp", 25, 3),
        (104, "20200402", 5, None, None, 4),
        (105, "20200403", 7, "cup", 1, 6),
        (106, "20200404", 1, "kettle", 40, 1),
    ]
    assert_same_rows(got, expected)
    bad = sorted(r["line"] for r in spark.read.parquet(paths.quarantine).collect())
    assert bad == ["", "107 20200404 +2 1 extra", "bad line"]


def test_inner_stream_pairs_by_key_text(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    paths = StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"))
    products = lines_frame(spark, PRODUCT_LINES, 0)
    for batch_no in range(len(ORDER_BATCHES)):
        land(spark, landing, batch_no)
        await_all([start_inner_join_stream(stream(spark, landing), products, paths)])
    await_all([start_inner_join_stream(stream(spark, landing), products, paths)])
    got = spark_rows(read_output(spark, paths))
    expected = [
        ("101", "20200401", "1", "kettle", "40", "2"),
        ("-1", "20200403", "1", "kettle", "40", "9"),
        ("102", "20200401", "10", "rug", "90", "1"),
        ("103", "20200402", "2", "lamp", "25", "3"),
        ("103", "20200402", "2", "lantern", "20", "3"),
        ("103", "20200402", "2", "lamp", "25", "3"),
        ("103", "20200402", "2", "lantern", "20", "3"),
        ("105", "20200403", "007", "cup", "1", "6"),
    ]
    assert_same_rows(got, expected)
    assert read_output(spark, paths).where(F.col("pid") == "+2").count() == 0
