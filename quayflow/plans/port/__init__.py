"""Port-wide views that combine multiple feeds."""
