"""Operators over a mixed table of orders and products.

The mixed table stacks both relations with a ``kind`` column, the same way the
reduce-side join shuffles them together. It supports grouping both sides by
key, carrying the first product of a key onto its orders, and sorting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linejoin.operators.ordering import secondary_sort_order, with_group_position
from linejoin.operators.skew import (
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    hot_keys,
    salt_dimension,
    salt_facts,
)
from linejoin.schemas import ORDER_KIND, PRODUCT_KIND, TAGGED_COLUMNS

# Rows of one key that stand together in one row of the grouped table.
DEFAULT_ROWS_PER_BLOCK = 10_000


def tagged_union(parts: Mapping[str, DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL of relations with different columns, each row labelled by source.

    ``parts`` maps a kind label to its DataFrame. Columns a relation lacks are
    null. Nothing is deduplicated. ``columns`` fixes the output column order
    (``kind`` first); by default the order of first appearance.
    """
    out = None
    for kind, df in parts.items():
        labelled = df.select(F.lit(kind).alias("kind"), *df.columns)
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    if out is None:
        raise ValueError("tagged_union needs at least one relation")
    return out.select(*columns) if columns else out


def orders_and_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """The mixed table ``kind, pid, id, order_date, num, name, price``."""
    return tagged_union({ORDER_KIND: orders, PRODUCT_KIND: products}, TAGGED_COLUMNS)


def _gathered(order_fields: Sequence[str], product_fields: Sequence[str]) -> list[Column]:
    """Aggregates that gather a group's order rows and product rows, each sorted, and count them."""
    found = []
    for kind, fields, name in ((ORDER_KIND, order_fields, "orders"), (PRODUCT_KIND, product_fields, "products")):
        rows = F.when(F.col("kind") == kind, F.struct(*[F.col(c) for c in fields]))
        found.append(F.sort_array(F.collect_list(rows)).alias(name))
    return [*found, F.count_if(F.col("kind") == ORDER_KIND).alias("n_orders"), F.count_if(F.col("kind") == PRODUCT_KIND).alias("n_products")]


def cogroup_by_key(
    tagged: DataFrame,
    key: str = "pid",
    order_fields: Sequence[str] = ("id", "order_date", "num"),
    product_fields: Sequence[str] = ("name", "price"),
) -> DataFrame:
    """Gather, per key present on either side, all its order and product rows.

    Columns: the key, ``orders`` and ``products`` (arrays of structs of the
    given fields, sorted ascending, nulls first, empty when a side has none),
    and their sizes ``n_orders`` and ``n_products``. Order rows with a null
    key form one group. ``n_orders * n_products`` is the key's inner-join row
    count. There is always one row per key, so all rows of a key must fit into
    one; use :func:`cogroup_in_blocks` where they may not.
    """
    return tagged.groupBy(key).agg(*_gathered(order_fields, product_fields))


def cogroup_in_blocks(
    tagged: DataFrame,
    key: str = "pid",
    order_fields: Sequence[str] = ("id", "order_date", "num"),
    product_fields: Sequence[str] = ("name", "price"),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """:func:`cogroup_by_key` in blocks of a fixed length, for keys with any number of rows.

    A key's rows stand in one sequence, products before orders, each sorted by
    their fields. Block ``part`` (from 0) holds the next ``rows_per_block`` of
    them, and only a key's last block is shorter. Put in order of ``part``, the
    blocks' arrays are those of :func:`cogroup_by_key`. No task holds more of a
    key than one block at a time.
    """
    if rows_per_block < 1:
        raise ValueError("rows_per_block must be at least 1")
    _, *within_key = secondary_sort_order(key, product_fields, order_fields)
    placed = with_group_position(tagged, key, within_key, "_place")
    part = F.floor((F.col("_place") - 1) / rows_per_block).alias("part")
    return placed.groupBy(key, part).agg(*_gathered(order_fields, product_fields))


def carry_first_in_group(
    tagged: DataFrame,
    key: str = "pid",
    carry: Sequence[str] = ("name", "price"),
    order_by: Sequence[str] = ("name", "price"),
    output: Sequence[str] = ("id", "order_date", "pid", "name", "price", "num"),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Copy each key's first product onto every order row of that key.

    Within a key, products sort before orders, by ``order_by`` with nulls last;
    a running ``first`` over that window copies the first product's ``carry``
    columns to the key's order rows, then product rows are dropped. Orders of
    keys without products, and of a null key, get nulls; products with a null
    key are ignored. The result equals :func:`left_lookup_join`.

    A hot key would make its window partition one task, so a key with more
    than ``rows_per_bucket`` order rows has its orders spread over buckets and
    its products repeated into every bucket; each bucket then sees all of the
    key's products before its share of the orders.
    """
    is_product = F.col("kind") == PRODUCT_KIND
    orders = tagged.where(~is_product)
    products = tagged.where(is_product & F.col(key).isNotNull())
    hot = hot_keys(orders, key, rows_per_bucket)
    salted = salt_facts(orders, key, hot).unionByName(salt_dimension(products, key, hot))
    sort = [F.when(is_product, 0).otherwise(1)]
    sort += [F.col(c).asc_nulls_last() for c in order_by]
    w = Window.partitionBy(key, BUCKET).orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_product = F.first(F.when(is_product, F.struct(*[F.col(c) for c in carry])), ignorenulls=True).over(w)
    carried = salted.withColumn("_first", first_product).where(~is_product)
    return carried.select(
        *[F.col(f"_first.{c}").alias(c) if c in carry else F.col(c) for c in output]
    )
