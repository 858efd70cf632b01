"""Continuous screening of ephemeris rows as they land (Structured Streaming)."""
