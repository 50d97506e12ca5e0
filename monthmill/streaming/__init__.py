"""Incremental table updates from streams, handling duplicates and late-arriving data of any age."""
