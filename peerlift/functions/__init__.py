"""Spark SQL expression builders, and helpers that apply them to DataFrames."""
