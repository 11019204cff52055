"""Jobs that prepare stored history for backtests and train models on it."""
