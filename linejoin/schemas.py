"""Schemas of the inputs and outputs, declared once.

Layouts are positional and fixed; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# One row per line of a text file, as the jobs read it from a folder.
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# Orders: ``id order_date pid num``.
ORDER_COLUMNS = ("id", "order_date", "pid", "num")
ORDER_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("order_date", StringType()),
        StructField("pid", IntegerType()),
        StructField("num", IntegerType()),
    ]
)

# Products: ``pid name price``.
PRODUCT_COLUMNS = ("pid", "name", "price")
PRODUCT_SCHEMA = StructType(
    [
        StructField("pid", IntegerType()),
        StructField("name", StringType()),
        StructField("price", IntegerType()),
    ]
)

# Enriched order detail, the result of both joins: ``id order_date pid name price num``.
DETAIL_COLUMNS = ("id", "order_date", "pid", "name", "price", "num")
DETAIL_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("order_date", StringType()),
        StructField("pid", IntegerType()),
        StructField("name", StringType()),
        StructField("price", IntegerType()),
        StructField("num", IntegerType()),
    ]
)

# The inner join keeps every value as the text it was written with.
TEXT_DETAIL_SCHEMA = StructType([StructField(c, StringType()) for c in DETAIL_COLUMNS])

# The SQL table over written detail text: ``pid`` is text there.
DETAIL_TABLE_COLUMNS = (
    ("id", "int"),
    ("order_date", "string"),
    ("pid", "string"),
    ("name", "string"),
    ("price", "int"),
    ("num", "int"),
)

# Columns of the mixed order/product table, labelled by ``kind``.
TAGGED_COLUMNS = ("kind", "pid", "id", "order_date", "num", "name", "price")

ORDER_KIND = "order"
PRODUCT_KIND = "product"

# Order id that marks a row to drop before the left join.
SENTINEL_ID = -1

# A key's kept product: least name (by code point), then least price, nulls last.
KEEP_ORDER = ("name", "price")
