"""Reusable DataFrame operators: joins, windows, positions, statistics."""
