"""Structured Streaming jobs over the sensor topic and the landing zone."""
