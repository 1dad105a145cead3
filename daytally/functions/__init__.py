"""Column expressions for rules shared across jobs."""
