"""Table definitions, catalog registration, writes, merges and maintenance."""
