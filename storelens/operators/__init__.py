"""Reusable DataFrame operators: data quality, pair counting, graph components."""
