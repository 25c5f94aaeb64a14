"""Readers and writers for input tables, CSV files and tables persisted by incremental jobs."""
