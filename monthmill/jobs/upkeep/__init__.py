"""Jobs that update existing tables incrementally, without a full rebuild."""
