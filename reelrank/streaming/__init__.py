"""Structured Streaming jobs over the rating log and rating deliveries."""
