"""Ship calls, loads and the ship changelog."""
