"""Operational reports on table specs, build order and build results."""
