"""Structured Streaming jobs over a feed of trade order lines."""
