"""Reports on credit portfolio performance over time."""
