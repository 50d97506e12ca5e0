"""Lossless exports of the raw tables as files."""
