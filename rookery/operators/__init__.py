"""Exact operators that take and return DataFrames."""
