"""Visitor reports for the customer portal."""
