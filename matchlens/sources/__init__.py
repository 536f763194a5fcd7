"""Readers, sinks and storage helpers for stored tables and landed responses."""
