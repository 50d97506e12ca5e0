"""Analytical base tables that join primary tables, gated on upstream build status."""
