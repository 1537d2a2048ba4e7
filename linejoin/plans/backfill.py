"""Repairing the text output of an earlier left join run with products that were missing then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.functions.text import int32_or_null, text_or_token
from linejoin.operators.joins import DEFAULT_BROADCAST_LIMIT, sized_join
from linejoin.operators.ordering import total_sort
from linejoin.operators.parsing import parse_typed_lines
from linejoin.plans.left_job import key_summary, product_dimension
from linejoin.session import fresh_dir, materialize
from linejoin.sources.lines import read_line_table

FILLED, OPEN, KEPT = "filled", "open", "kept"


def fill_in_products(detail_lines: DataFrame, products: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``detail_lines`` with names and prices from ``products`` (``pid``, ``name``, ``price``) where they are missing.

    A line is open if it has six fields with ``NULL`` as both name and price
    and an int32 as pid. Its two NULLs give way to the pid's product, if there
    is one; every other character of every line stays. ``status`` says whether
    a line was filled, is still open, or was never open.
    """
    fields = F.split("line", " ", -1)
    is_open = (F.size(fields) == 6) & (F.get(fields, 3) == "NULL") & (F.get(fields, 4) == "NULL")
    keyed = detail_lines.withColumn("pid", F.when(is_open, int32_or_null(F.get(fields, 2))))
    found = sized_join(keyed, products.select("pid", "name", "price", F.lit(True).alias("known")), "pid", "left", limit)
    filled = F.concat_ws(" ", F.slice(fields, 1, 3), text_or_token("name"), text_or_token("price"), F.get(fields, 5))
    status = F.when(F.col("known"), FILLED).when(F.col("pid").isNotNull(), OPEN).otherwise(KEPT)
    return found.select(
        *[c for c in detail_lines.columns if c != "line"], F.when(F.col("known"), filled).otherwise(F.col("line")).alias("line"), status.alias("status")
    )


def run_backfill_job(detail_lines: DataFrame, product_lines: DataFrame, output_path: str, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Write the repaired lines to the new folder ``output_path``, in the order of the earlier output, and return them.

    The earlier output is only read. Part files in name order hold its files'
    lines in order of file and line number.
    """
    products = product_dimension(key_summary(parse_typed_lines(product_lines)))
    repaired = materialize(fill_in_products(detail_lines, products, limit), "repaired")
    total_sort(repaired, [F.col("file_path"), F.col("line_no")]).select(F.col("line").alias("value")).write.mode("errorifexists").text(output_path)
    return repaired


def detail_backfill_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Repair the landed detail lines with the landed product lines; without ``output_path`` a new folder is made."""
    lines = (read_line_table(spark, tables_dir, f"{kind}_file_lines") for kind in ("detail", "product"))
    return run_backfill_job(*lines, output_path or fresh_dir(spark, "backfilled")).select("line_id", "file_path", "line", "status")
