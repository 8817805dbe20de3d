"""Structured Streaming jobs over the sentence topic."""
