"""Sources and sinks: input tables, delivered JSON files, the Parquet warehouse, SQL."""
from eventyard.sources.sql import run_sql
from eventyard.sources.tables import Tables, read_table
from eventyard.sources.warehouse import Warehouse, work_root

__all__ = ["Tables", "Warehouse", "read_table", "run_sql", "work_root"]
