"""Structured Streaming jobs over the play feed."""
