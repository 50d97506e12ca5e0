"""Ingestion of credit bureau score files."""
