"""Structured Streaming jobs over arriving extract lines."""
