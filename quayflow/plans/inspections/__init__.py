"""Container inspections and customs clearance."""
