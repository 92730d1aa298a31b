"""Readers and writers for the landed inputs and published tables."""
