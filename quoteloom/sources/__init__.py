"""Readers for landed feeds, and read and write operations for stored tables."""
