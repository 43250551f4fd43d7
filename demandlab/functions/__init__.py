"""Column expressions shared by operators: calendar, bands and metrics."""
