"""Batch building blocks. Each takes and returns DataFrames; none collects data."""
