"""Warehouse operators: relational helpers, ids, dimensions and bridges, checks, storage."""
