"""Built-in column expressions used by the operators."""

from linejoin.functions.text import (
    INT_PATTERN,
    TOKEN_PATTERN,
    file_name,
    file_stem,
    int32_or_null,
    is_int32,
    plain_int_text,
    space_fields,
    text_or_token,
    whitespace_tokens,
)

__all__ = [
    "INT_PATTERN",
    "TOKEN_PATTERN",
    "file_name",
    "file_stem",
    "int32_or_null",
    "is_int32",
    "plain_int_text",
    "space_fields",
    "text_or_token",
    "whitespace_tokens",
]
