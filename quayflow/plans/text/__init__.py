"""Counts of words and sentences in text files."""
