"""Transformations from raw order lines to the star schema: type casting, dimensions, the fact table and merges."""
