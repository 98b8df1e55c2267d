"""Container traffic, weights, locations and deliveries."""
