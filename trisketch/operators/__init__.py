"""Batch operators that take and return DataFrames."""
