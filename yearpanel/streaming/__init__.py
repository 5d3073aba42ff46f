"""Structured Streaming jobs over the landing folder of response pages."""
