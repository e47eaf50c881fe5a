"""Reusable DataFrame operators (each: DataFrames + parameters -> DataFrame)."""
