"""Batch jobs that read from an input directory and write to an output directory."""
