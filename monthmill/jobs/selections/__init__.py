"""Queries whose results are returned, not written: user SQL, templates and unioned sources."""
