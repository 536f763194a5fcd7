"""Reusable DataFrame operators: relational helpers, document flattening, graphs."""
