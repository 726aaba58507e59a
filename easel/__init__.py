"""easel: a PySpark toolkit that builds and maintains a dimensional art warehouse.

It loads messy delimited painter and painting sources, removes duplicate
entities, turns comma-separated cells into dimension and bridge tables,
enriches dimensions with lookups and with year ranges read from free text,
builds a wide fact table, keeps it current from an arrivals stream and serves
count and co-occurrence marts.  Every step is a DataFrame transformation.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
