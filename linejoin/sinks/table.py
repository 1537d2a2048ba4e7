"""Expose detail rows as typed SQL tables that other sessions can query.

*A folder of text* is registered in place: a catalog view of the chosen name
reads its lines, splits each at single spaces (a tab is data) and types the
fields. Field i fills column i, missing fields are null, extra fields are
ignored, an empty field or the null marker is null, and int columns follow the
same int32 rule as the jobs, so ``+7`` is 7 and ``19.99`` is null. Every line is
a row, blank ones included. Nothing is moved or copied, and dropping the table
leaves the files.

*Rows by month* are written as a table of their own with one folder per month,
so a query for one month reads nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.functions.text import INT_PATTERN
from linejoin.schemas import DETAIL_TABLE_COLUMNS

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _check_name(name: str) -> None:
    if not _NAME.fullmatch(name):
        raise ValueError(f"not a plain table name: {name!r}")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _typed_field(i: int, name: str, kind: str, null_token: str) -> str:
    field = f"nullif(nullif(get(split(value, ' ', -1), {i}), ''), {_sql_string(null_token)})"
    if kind == "int":
        return f"CASE WHEN {field} RLIKE {_sql_string(INT_PATTERN)} THEN try_cast({field} AS INT) END AS `{name}`"
    return f"CAST({field} AS {kind}) AS `{name}`"


def register_text_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Sequence[tuple[str, str]] = DETAIL_TABLE_COLUMNS,
    null_token: str = r"\N",
) -> DataFrame:
    """Register ``path`` as table ``name`` with typed ``columns`` and return it.

    ``columns`` are (name, SQL type) pairs; ``'int'`` columns use the int32
    rule, others are cast from text. A field equal to ``null_token``, or
    empty, is null. The table is a view in the catalog, so it lasts as long as
    the catalog does and leaves no helper table behind.
    """
    _check_name(name)
    fields = ", ".join(_typed_field(i, column, kind, null_token) for i, (column, kind) in enumerate(columns))
    folder = path.replace("`", "``")
    spark.sql(f"CREATE VIEW `{name}` AS SELECT {fields} FROM text.`{folder}`")
    return spark.table(name)


def drop_text_table(spark: SparkSession, name: str) -> None:
    """Drop table ``name``; its folder and files stay where they are."""
    _check_name(name)
    spark.sql(f"DROP VIEW IF EXISTS `{name}`")


def write_table_by(df: DataFrame, name: str, column: str) -> DataFrame:
    """Write ``df`` as a new catalog table stored apart by ``column``, and return it.

    Rows are dealt out by ``column`` into files of an even size: a value with
    very many rows gets many files, and one with few gets one. The table must
    not exist yet.
    """
    _check_name(name)
    df.hint("rebalance", F.col(column)).write.partitionBy(column).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)
