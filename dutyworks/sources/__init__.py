"""Reading and writing the domain tables: files, JDBC and partitioned stores."""

from dutyworks.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
