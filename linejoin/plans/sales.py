"""Reports on what was ordered: sales by month, totals of orders, products bought together.

A price belongs to a product and not to an order line, so amounts are worked
out after order rows have been added up. Money is counted in exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.functions.text import day_or_null, month_of
from linejoin.operators.joins import DEFAULT_BROADCAST_LIMIT, left_lookup_join, one_row_per_key, sized_join
from linejoin.operators.ordering import with_global_position
from linejoin.operators.running import TOTAL, with_earlier
from linejoin.plans.left_job import key_summary, order_facts, parsed_copy, product_dimension
from linejoin.schemas import KEEP_ORDER, SENTINEL_ID
from linejoin.session import materialize, remove_scratch
from linejoin.sources.lines import read_line_tables
from linejoin.sources.records import read_orders, read_products

MONEY = "decimal(38,0)"
MEASURES = ("n_lines", "units", "revenue", "n_unpriced")


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))


def monthly_sales(parsed: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Units and revenue per month and product, per month, and in all, from parsed lines.

    ``level`` says which of the three a row is. The orders are added up per
    month and pid, partly before any shuffle, and only these sums meet the
    products. The two higher levels are sums of the lowest, so every measure
    has the same total at each level. Orders without a readable date stand
    under a null month.
    """
    month = month_of(day_or_null("order_date")).alias("month")
    sold = order_facts(parsed).groupBy(month, "pid").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("num").alias("units"))
    products = product_dimension(key_summary(parsed)).select("pid", "name", "price")
    revenue = _or_zero(F.col("price").cast("decimal(10,0)") * F.col("units").cast("decimal(19,0)")).cast(MONEY)
    unpriced = F.when(F.col("price").isNull(), F.col("n_lines")).otherwise(0).cast("long")
    by_product = materialize(
        sized_join(sold, products, "pid", "left", limit).select(
            F.lit("product").alias("level"), "month", "pid", "name", "n_lines", "units", revenue.alias("revenue"), unpriced.alias("n_unpriced")
        ),
        "sales",
    )
    sums = [_or_zero(F.sum(c)).cast(by_product.schema[c].dataType).alias(c) for c in MEASURES]
    by_month = by_product.groupBy("month").agg(*sums).withColumn("level", F.lit("month"))
    total = by_product.agg(*sums).withColumn("level", F.lit("total"))
    return by_product.unionByName(by_month, allowMissingColumns=True).unionByName(total, allowMissingColumns=True)


def monthly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales from the landed lines, which are parsed once."""
    parsed, copy = parsed_copy(read_line_tables(spark, tables_dir))
    try:
        return monthly_sales(parsed)
    finally:
        remove_scratch(spark, copy)


# A product is in class A or B if those before it have less than this many percent of all revenue.
CLASS_LIMITS = {"A": 80, "B": 95}


def revenue_classes(parsed: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Products by revenue, highest first, with the running revenue and a class, from parsed lines.

    The product that crosses a limit still belongs to the better class.
    Revenues of 0 or less are in class C and count in no sum. Places and
    running sums are found in blocks, so no task has to hold all products.
    """
    sold = order_facts(parsed).groupBy("pid").agg(F.sum("num").alias("units"))
    products = product_dimension(key_summary(parsed)).select("pid", "name", "price")
    revenue = (F.col("price").cast("decimal(10,0)") * F.col("units").cast("decimal(19,0)")).cast(MONEY).alias("revenue")
    earned = sized_join(sold, products, "pid", "inner", limit).select("pid", "name", revenue)
    counted = F.greatest(F.col("revenue"), F.lit(0)).cast(MONEY).alias("counted")
    placed = materialize(
        with_global_position(earned, [F.desc("revenue"), F.col("pid")], "place").select("*", counted, F.lit("all").alias("group")), "revenue"
    )
    total = int(placed.agg(F.sum("counted")).first()[0] or 0)
    ranked = with_earlier(placed, "group", "place", {"before": (TOTAL, "counted")})
    label = F.lit("C")
    for name, percent in reversed(CLASS_LIMITS.items()):
        reached = F.lit(Decimal(-(-total * percent // 100)))  # whole numbers below the limit lie below it rounded up
        label = F.when((F.col("revenue") > 0) & (F.col("before") < reached), name).otherwise(label)
    return ranked.select("pid", "name", "revenue", "place", (F.col("before") + F.col("counted")).cast(MONEY).alias("running"), label.alias("class"))


def revenue_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue classes from the landed lines, which are parsed once."""
    parsed, copy = parsed_copy(read_line_tables(spark, tables_dir))
    try:
        return revenue_classes(parsed)
    finally:
        remove_scratch(spark, copy)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, products, units and amount of every order, and how many of its rows have no price or number.

    Each order row meets one product at most, so a pid with several product
    rows multiplies nothing.
    """
    orders = read_orders(spark, tables_dir).where(F.col("id") != SENTINEL_ID)
    rows = left_lookup_join(orders, read_products(spark, tables_dir), "pid", KEEP_ORDER)
    amount = F.col("price").cast("decimal(10,0)") * F.col("num").cast("decimal(10,0)")
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("pid")).cast("long").alias("n_products"),
        _or_zero(F.sum("num")).alias("units"),
        _or_zero(F.sum(amount)).cast(MONEY).alias("amount"),
        F.count_if(amount.isNull()).alias("n_unpriced"),
    )


def bought_together(orders: DataFrame) -> DataFrame:
    """Pairs ``pid_a`` < ``pid_b`` that stand in one order, with the orders that hold both and either, and the lift.

    An order is all rows of one id, and a product counts once in it. Each task
    counts the pairs of its orders before any pair is shuffled. A pair of a
    product with itself counts that product's orders. ``lift`` compares the
    orders with both to what chance would give; 1 means no connection.
    """
    baskets = orders.where((F.col("id") != SENTINEL_ID) & F.col("pid").isNotNull()).groupBy("id").agg(F.sort_array(F.collect_set("pid")).alias("pids"))
    first = baskets.select("pids", F.posexplode("pids").alias("at", "pid_a"))
    pairs = first.select("pid_a", F.explode(F.slice("pids", F.col("at") + 1, F.size("pids"))).alias("pid_b"), (F.col("at") == 0).alias("opens"))
    counts = materialize(
        pairs.groupBy("pid_a", "pid_b").agg(F.count(F.lit(1)).alias("n_both"), F.count_if(F.col("opens")).alias("n_opened")), "pairs"
    )
    alone = counts.where("pid_a = pid_b")
    n_orders = alone.agg(F.sum("n_opened")).first()[0] or 0  # each order's least pid opens it
    found = counts.where("pid_a < pid_b").drop("n_opened")
    for side in "ab":
        found = sized_join(found, alone.select(F.col("pid_a").alias(f"pid_{side}"), F.col("n_both").alias(f"n_{side}")), f"pid_{side}", "inner")
    lift = F.col("n_both") * F.lit(float(n_orders)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("pid_a", "pid_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in one order, with the names that are kept for them."""
    found = bought_together(read_orders(spark, tables_dir))
    names = one_row_per_key(read_products(spark, tables_dir), "pid", KEEP_ORDER)
    for side in "ab":
        found = sized_join(found, names.select(F.col("pid").alias(f"pid_{side}"), F.col("name").alias(f"name_{side}")), f"pid_{side}", "left")
    return found.select("pid_a", "pid_b", "name_a", "name_b", "n_both", "n_a", "n_b", "lift")
