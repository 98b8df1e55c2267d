"""Sinks that commit each micro-batch once: tables, topics, JSON Lines files, databases and the console."""
