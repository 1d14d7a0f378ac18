"""Structured Streaming jobs over the per-site dose feed."""
