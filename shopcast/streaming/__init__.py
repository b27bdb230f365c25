"""Structured Streaming jobs over line and impression streams."""
