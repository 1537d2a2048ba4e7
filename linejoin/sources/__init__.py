"""Input sources: folders of text lines, tables of landed lines, typed records."""

from linejoin.sources.lines import (
    JOB_LINE_TABLES,
    read_line_table,
    read_line_tables,
    scan_text_dir,
    with_provenance,
)
from linejoin.sources.records import read_orders, read_products

__all__ = [
    "JOB_LINE_TABLES",
    "read_line_table",
    "read_line_tables",
    "read_orders",
    "read_products",
    "scan_text_dir",
    "with_provenance",
]
