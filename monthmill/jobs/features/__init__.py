"""Feature and target tables, one row per customer or contract and month."""
