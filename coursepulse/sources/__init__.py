"""Reading the raw extract, typed staging of the six tables, and the table store."""

from coursepulse.sources.raw import RawTables, read_raw, read_raw_table
from coursepulse.sources.staging import Tables, stage_all

__all__ = ["RawTables", "Tables", "read_raw", "read_raw_table", "stage_all"]
