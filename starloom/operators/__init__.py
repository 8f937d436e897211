"""Reusable DataFrame operators: conform, star joins, OLAP, windows, distinct counts,
data quality and merges."""
