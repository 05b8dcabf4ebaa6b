"""Structured Streaming jobs on the demand and temperature feeds."""
