"""Warehouse table models, each defined as a transformation of its input DataFrames."""
