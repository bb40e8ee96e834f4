"""Reading and writing tables: stored Parquet tables, landed JSON chunks and
the partitioned posts table with its upsert."""
