"""Sources of already typed order and product records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linejoin.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA


def read_orders(spark: SparkSession, tables_dir: str, name: str = "order_records") -> DataFrame:
    """Typed order rows ``id, order_date, pid, num``."""
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_products(spark: SparkSession, tables_dir: str, name: str = "product_records") -> DataFrame:
    """Typed product rows ``pid, name, price``."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
