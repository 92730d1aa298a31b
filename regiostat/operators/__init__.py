"""Reusable ``DataFrame -> DataFrame`` operators.

They take column names, window lengths and thresholds as arguments and know
nothing about the concrete tables; ``regiostat.plans`` composes them.
"""
