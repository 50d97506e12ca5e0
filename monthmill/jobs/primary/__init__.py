"""Primary tables: month-partitioned tables built directly from the raw sources."""
