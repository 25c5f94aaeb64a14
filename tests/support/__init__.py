"""Test data and naive reference implementations for validating the library."""
