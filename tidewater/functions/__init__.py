"""Column expressions shared by the operators. All run inside the JVM."""

from tidewater.functions.text import (
    decimal_text,
    split_fields,
    utf16_length,
    string_hash,
)
from tidewater.functions.parse import parse_columns, PARSED_SCHEMA_DDL

__all__ = [
    "decimal_text", "split_fields", "utf16_length", "string_hash",
    "parse_columns", "PARSED_SCHEMA_DDL",
]
