"""Writers: text, key/value text, named and routed outputs, sequence, binary records, JDBC."""

from recordflow.sinks.text import (
    key_value_line,
    read_named,
    read_part_lines,
    read_routed,
    read_text_lines,
    write_lines,
    write_named,
    write_routed,
)

__all__ = ["key_value_line", "write_lines", "write_named", "write_routed", "read_named",
           "read_routed", "read_part_lines", "read_text_lines"]
