"""Truck trips and staff shifts."""
