"""Named queries and batch jobs over a folder of tables, with DuckDB statements of their results."""
