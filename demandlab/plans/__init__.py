"""Multi-step plans: stored tables, feature panels, training and forecasting."""
