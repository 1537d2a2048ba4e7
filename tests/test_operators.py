"""Single operators on small invented rows, odd rows included."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from linejoin.functions.text import file_name, file_stem, int32_or_null, is_int32, space_fields, whitespace_tokens
from linejoin.operators.grouping import orders_and_products, tagged_union
from linejoin.operators.joins import one_row_per_key
from linejoin.operators.ordering import secondary_sort, sort_by_text_key
from linejoin.operators.parsing import MalformedInputError, ingest_delimited, parse_typed_lines
from linejoin.operators.routing import drop_empty_lines, route_by_field_count, route_by_path
from linejoin.schemas import LINE_SCHEMA
from linejoin.sinks.text import key_tab_line, space_delimited_line, write_key_sharded
from linejoin.sources.lines import read_key_sharded_text


def lines(spark, texts, path="/landing/x/order-1.txt"):
    return spark.createDataFrame([(i, path, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_tokens_fields_and_ints(spark):
    df = spark.createDataFrame(
        [("a  b\tc ",), ("",), ("   ",), ("x\x0by",), ("+007",), ("-0",), ("2147483648",), ("1.5",), ("١٢",)],
        "s string",
    )
    rows = df.select(
        whitespace_tokens("s").alias("tok"),
        space_fields("s").alias("f"),
        int32_or_null("s").alias("v"),
        is_int32("s").alias("ok"),
    ).collect()
    assert rows[0]["tok"] == ["a", "b", "c"] and rows[0]["f"] == ["a", "", "b\tc"]
    assert rows[1]["tok"] == [] and rows[2]["f"] == []
    assert rows[3]["tok"] == ["x\x0by"], "a vertical tab is not a token separator"
    assert [r["v"] for r in rows[4:]] == [7, 0, None, None, None]
    assert [r["ok"] for r in rows[4:]] == [True, True, False, False, False]


def test_file_name_and_stem(spark):
    df = spark.createDataFrame([("/a/b/order-1.txt.gz",), ("plain",), ("/a/.hidden",)], "p string")
    got = [tuple(r) for r in df.select(file_name("p"), file_stem("p")).collect()]
    assert got == [("order-1.txt.gz", "order-1"), ("plain", "plain"), (".hidden", "")]


def test_routing(spark):
    df = lines(spark, ["1 2 3", "", " ", "1 2 3 4", "a b c d e"])
    assert drop_empty_lines(df).count() == 4
    assert [r["kind"] for r in route_by_field_count(df).orderBy("line_id").collect()] == [
        "product", None, None, "order", None
    ]
    notes = lines(spark, ["1 2 3"], path="/landing/x/notes.txt")
    both = lines(spark, ["1 2 3"], path="/landing/order/product-1.txt")
    assert route_by_path(notes).count() == 0
    assert route_by_path(both).first()["kind"] == "order"
    assert route_by_path(both, match_on="file_name").first()["kind"] == "product"


def test_parse_typed_lines_reasons(spark):
    df = lines(spark, ["7 lamp 25", "1 d 007 2", "pid name price", "1 2", "5 tray 19.99", "5 tea pot 12"])
    got = {r["line"]: (r["kind"], r["reason"], r["pid"]) for r in parse_typed_lines(df).collect()}
    assert got == {
        "7 lamp 25": ("product", None, 7),
        "1 d 007 2": ("order", None, 7),
        "pid name price": (None, "not_int", None),
        "1 2": (None, "token_count", None),
        "5 tray 19.99": (None, "not_int", None),
        "5 tea pot 12": (None, "not_int", None),
    }


def test_ingest_delimited_drops_or_fails_on_short_lines(spark):
    df = lines(spark, ["1 d 7 2 extra", "1 d 7"])
    rows = ingest_delimited(df, ("id", "order_date", "pid", "num"), on_malformed="drop").collect()
    assert [tuple(r) for r in rows] == [("1", "d", "7", "2")]
    with pytest.raises(Exception, match="too few fields"):
        ingest_delimited(df, ("id", "order_date", "pid", "num")).collect()
    with pytest.raises(ValueError):
        ingest_delimited(df, ("id",), on_malformed="skip")
    assert issubclass(MalformedInputError, ValueError)


def test_one_row_per_key_keeps_whole_rows(spark):
    df = spark.createDataFrame(
        [(1, "b", 1), (1, "a", 9), (1, "a", 3), (2, None, 1), (2, "z", None), (3, None, None), (3, None, 2)],
        "pid int, name string, price int",
    )
    got = {r["pid"]: (r["name"], r["price"]) for r in one_row_per_key(df, "pid", ("name", "price")).collect()}
    assert got == {1: ("a", 3), 2: ("z", None), 3: (None, 2)}


def test_tagged_union_and_sorts(spark):
    orders = spark.createDataFrame([(1, "d", 10, 1), (2, "d", 2, 1), (3, "d", None, 1)], "id int, order_date string, pid int, num int")
    products = spark.createDataFrame([(10, "rug", 9), (2, "cup", 1), (-3, "vase", 2)], "pid int, name string, price int")
    mixed = orders_and_products(orders, products)
    assert mixed.columns == ["kind", "pid", "id", "order_date", "num", "name", "price"]
    order = [(r["pid"], r["kind"]) for r in secondary_sort(mixed).collect()]
    assert order == [(None, "order"), (-3, "product"), (2, "product"), (2, "order"), (10, "product"), (10, "order")]
    text = [r["pid"] for r in sort_by_text_key(mixed.where(F.col("pid").isNotNull()), "pid", ("kind",)).collect()]
    assert text == [-3, 10, 10, 2, 2]
    labelled = tagged_union({"a": orders.select("pid"), "b": products.select("pid", "name")})
    assert labelled.where(F.col("kind") == "a").where(F.col("name").isNull()).count() == 3


def test_text_lines_render_nulls(spark):
    df = spark.createDataFrame([(104, "d", 5, None, None, 4)], "id int, order_date string, pid int, name string, price int, num int")
    cols = ("id", "order_date", "pid", "name", "price", "num")
    row = df.select(space_delimited_line(cols).alias("a"), key_tab_line("id", cols[1:]).alias("b")).first()
    assert row["a"] == "104 d 5 NULL NULL 4"
    assert row["b"] == "104\td 5 NULL NULL 4"


def test_sharded_text_round_trip_over_many_files(spark, scratch_dir):
    # Odd rows on purpose: null keys, negative keys, repeated rows, a name with a space, an empty name.
    rows = [(k % 7 - 3 if k % 11 else None, k % 5, f"n {k % 3}" if k % 4 else "", k % 2) for k in range(400)]
    rows += [(2, 1, "same", 0)] * 30
    df = spark.createDataFrame(rows, "pid int, id int, name string, num int")
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "256",
        "spark.sql.files.openCostInBytes": "0",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        path = f"{scratch_dir}/shards"
        write_key_sharded(df, "pid", 3, path, fmt="text")
        got = [tuple(r) for r in read_key_sharded_text(spark, path).collect()]
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

    assert max(len(glob.glob(d + "/part-*")) for d in glob.glob(path + "/shard=*")) > 1

    def key(row):
        return tuple((False, 0) if v is None else (True, v) for v in row)

    def text(v):
        return "NULL" if v is None else str(v)

    expected = []
    for shard in {None if r[0] is None else r[0] % 3 for r in rows}:
        members = sorted((r for r in rows if (None if r[0] is None else r[0] % 3) == shard), key=key)
        expected += [(shard, i + 1, " ".join(text(v) for v in r)) for i, r in enumerate(members)]
    assert sorted(got, key=key) == sorted(expected, key=key)
