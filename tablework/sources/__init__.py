"""Table readers, CSV import/export and model persistence."""

from tablework.sources.tables import SCHEMAS, read_table, schema_of, table_path

__all__ = ["SCHEMAS", "read_table", "schema_of", "table_path"]
