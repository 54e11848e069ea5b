"""Batch jobs that load and maintain the warehouse. Each change to a table is atomic."""
