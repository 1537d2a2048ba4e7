"""Both joins over order lines that arrive as a stream.

Order lines are read with Structured Streaming; the products are a fixed
table read once, reduced, written to the checkpoint folder and measured, so
each micro-batch joins against the same small copy, broadcast when it fits.
Output goes to a file sink whose commit log, together with the query's
checkpoint, makes a restart resume exactly after the last committed batch:
no line is lost and none is written twice.

The left stream also writes its malformed lines to a quarantine folder, as a
second query over the same source with its own checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linejoin.operators.joins import DEFAULT_BROADCAST_LIMIT, checked_broadcast
from linejoin.operators.parsing import (
    malformed_typed_lines,
    parse_typed_lines,
    split_text_fields,
    text_orders,
    text_products,
    typed_products,
)
from linejoin.operators.joins import one_row_per_key
from linejoin.schemas import DETAIL_COLUMNS, KEEP_ORDER, ORDER_KIND, PRODUCT_KIND, SENTINEL_ID
from linejoin.session import fresh_dir
from linejoin.sources.lines import read_line_table, read_line_table_stream


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming join writes: output, its checkpoint, and the quarantine's."""

    output: str
    checkpoint: str
    quarantine: str | None = None
    quarantine_checkpoint: str | None = None


def product_lookup(product_lines: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """One product per pid from product lines: 3 tokens, int pid and price; least name, then price."""
    products = typed_products(parse_typed_lines(product_lines)).select("pid", "name", "price")
    return checked_broadcast(one_row_per_key(products, "pid", KEEP_ORDER), limit)


def enriched_order_stream(order_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Well-formed order lines of the stream (id -1 dropped) with their product or nulls."""
    parsed = parse_typed_lines(order_lines)
    orders = parsed.where((F.col("kind") == ORDER_KIND) & (F.col("id") != SENTINEL_ID))
    return orders.select("id", "order_date", "pid", "num").join(lookup, "pid", "left").select(*DETAIL_COLUMNS)


def start_left_join_stream(
    order_lines: DataFrame,
    product_lines: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    limit: int = DEFAULT_BROADCAST_LIMIT,
) -> list[StreamingQuery]:
    """Start the left join over a stream of order lines; returns the running queries.

    With ``available_now`` the queries process what has arrived and stop;
    otherwise they keep running. Restarting with the same paths continues
    after the last committed batch.
    """
    lookup = product_lookup(product_lines, limit)
    queries = []
    writer = enriched_order_stream(order_lines, lookup).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    queries.append(writer.start(paths.output))
    if paths.quarantine is not None:
        bad = malformed_typed_lines(parse_typed_lines(order_lines))
        qwriter = bad.writeStream.format("parquet").outputMode("append")
        qwriter = qwriter.option("checkpointLocation", paths.quarantine_checkpoint or paths.quarantine + "_checkpoint")
        qwriter = qwriter.trigger(availableNow=True) if available_now else qwriter
        queries.append(qwriter.start(paths.quarantine))
    return queries


def paired_order_stream(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines of the stream paired with every product of identical pid text."""
    orders = text_orders(split_text_fields(order_lines, kind=ORDER_KIND)).drop("line_id")
    return orders.join(products, "pid", "inner").select(*DETAIL_COLUMNS)


def start_inner_join_stream(
    order_lines: DataFrame,
    product_lines: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    limit: int = DEFAULT_BROADCAST_LIMIT,
) -> StreamingQuery:
    """Start the inner join over a stream of order lines against fixed product lines.

    Order lines count as orders and product lines as products whatever their
    file is called; both are split at single spaces and stay text.
    """
    fields = split_text_fields(product_lines, kind=PRODUCT_KIND)
    products = checked_broadcast(text_products(fields).drop("line_id"), limit)
    writer = paired_order_stream(order_lines, products).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(paths.output)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def read_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Everything the file sink has committed so far."""
    return spark.read.parquet(paths.output)


# ---------------------------------------------------------------------------
# Queries: order lines of a landed table as the stream, product lines fixed.


def _paths(spark: SparkSession, label: str, quarantine: bool) -> StreamPaths:
    out = fresh_dir(spark, f"{label}-out")
    if not quarantine:
        return StreamPaths(out, out + "-checkpoint")
    return StreamPaths(out, out + "-checkpoint", out + "-quarantine", out + "-quarantine-checkpoint")


def left_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order lines through the left join until caught up; return what was committed."""
    paths = _paths(spark, "left-stream", quarantine=True)
    orders = read_line_table_stream(spark, tables_dir, "order_file_lines")
    products = read_line_table(spark, tables_dir, "product_file_lines")
    await_all(start_left_join_stream(orders, products, paths))
    return read_output(spark, paths)


def inner_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order lines through the inner join until caught up; return what was committed."""
    paths = _paths(spark, "inner-stream", quarantine=False)
    orders = read_line_table_stream(spark, tables_dir, "order_file_lines")
    products = read_line_table(spark, tables_dir, "product_file_lines")
    await_all([start_inner_join_stream(orders, products, paths)])
    return read_output(spark, paths)
