"""Readers: tables, text lines, key/value lines, N-line tasks, sequence files, JDBC."""

from recordflow.sources.tables import read_table
from recordflow.sources.text import (
    read_key_value,
    read_lines,
    with_line_tasks,
)

__all__ = ["read_table", "read_lines", "read_key_value", "with_line_tasks"]
