"""Column expressions and month arithmetic shared by operators, builds and jobs."""
