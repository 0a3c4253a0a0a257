"""Sources and sinks: line files, columnar tables, databases and object stores."""

from recordflow.sources.readers import (
    from_values,
    read_jdbc,
    read_lines,
    read_object_store,
    read_parquet,
    read_table,
    s3a_options,
)
from recordflow.sources.writers import (
    preview,
    write_lines,
    write_lines_with_header,
    write_parquet,
    write_routed,
)
from recordflow.sources.storage import scratch_path

__all__ = [
    "from_values",
    "preview",
    "read_jdbc",
    "read_lines",
    "read_object_store",
    "read_parquet",
    "read_table",
    "s3a_options",
    "scratch_path",
    "write_lines",
    "write_lines_with_header",
    "write_parquet",
    "write_routed",
]
