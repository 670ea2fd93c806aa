"""Structured Streaming jobs over the landing log and bucket notifications."""
