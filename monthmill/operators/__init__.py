"""Reusable, table-agnostic DataFrame transformations.

Each operator is designed for skewed data, where one key may account for a large fraction of rows.
It aggregates before shuffling and only uses window partitions whose size is bounded independently
of the input row count, for example by the number of calendar periods.
"""
