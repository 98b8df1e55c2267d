"""Infrastructure for running jobs on Structured Streaming, in backlog or live mode."""
