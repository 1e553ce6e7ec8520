"""Structured Streaming jobs that keep play counts, matrices and lists current."""
