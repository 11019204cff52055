"""Models trained on historical data. Each is a small table that can be saved and reused."""
