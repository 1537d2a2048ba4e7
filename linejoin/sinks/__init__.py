"""Output sinks: delimited text, key-sharded exports and SQL tables over text."""

from linejoin.sinks.table import drop_text_table, register_text_table, write_table_by
from linejoin.sinks.text import (
    key_tab_line,
    shard_of,
    space_delimited_line,
    write_key_sharded,
    write_key_tab,
    write_space_delimited,
)

__all__ = [
    "drop_text_table",
    "key_tab_line",
    "register_text_table",
    "shard_of",
    "space_delimited_line",
    "write_key_sharded",
    "write_key_tab",
    "write_space_delimited",
]
