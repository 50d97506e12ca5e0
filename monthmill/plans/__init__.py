"""Table build plans: periods, queries, input validation, reports, base tables and full models."""
