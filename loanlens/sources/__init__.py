"""Sources and sinks: delivered tables, raw pipe files, stage CSV and Parquet."""

from loanlens.sources.files import (
    read_origination_files,
    read_parquet,
    read_performance_files,
    read_stage_csv,
    read_table,
    write_parquet,
    write_pipe_files,
    write_stage_csv,
)
from loanlens.sources.typed import cast_fields, load_origination, load_performance

__all__ = [
    "cast_fields",
    "load_origination",
    "load_performance",
    "read_origination_files",
    "read_parquet",
    "read_performance_files",
    "read_stage_csv",
    "read_table",
    "write_parquet",
    "write_pipe_files",
    "write_stage_csv",
]
