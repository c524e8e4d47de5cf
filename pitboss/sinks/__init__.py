"""Writers for tables and text lines.  A write replaces its own output folder as a whole, or
adds the rows that a table lacks, so a job that is run again leaves exactly one copy of each row."""

from pitboss.sinks.writers import materialize, merge_rows, write_lines, write_table

__all__ = ["materialize", "merge_rows", "write_lines", "write_table"]
