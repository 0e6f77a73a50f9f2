"""Landed payloads to typed tables, and the stored tables the jobs write."""
