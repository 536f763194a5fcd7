"""Structured Streaming jobs over landed match documents."""
