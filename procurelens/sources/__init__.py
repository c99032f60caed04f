"""Reading input tables and publishing curated ones."""

from procurelens.sources.tables import (
    INPUT_SCHEMAS,
    read_table,
    require_columns,
    stream_table,
    table_path,
)
from procurelens.sources.catalog import name_inputs, name_table, publish, read_named

__all__ = [
    "INPUT_SCHEMAS",
    "name_inputs",
    "name_table",
    "publish",
    "read_named",
    "read_table",
    "require_columns",
    "stream_table",
    "table_path",
]
