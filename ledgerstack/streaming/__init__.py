"""Structured Streaming jobs over the core database's transaction feed."""
