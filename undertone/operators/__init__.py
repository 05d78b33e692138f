"""Operators that take and return DataFrames, processing each corpus independently."""
