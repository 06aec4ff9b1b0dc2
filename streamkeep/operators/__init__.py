"""Relational operators: each takes and returns DataFrames built from Spark expressions."""
