"""Reusable DataFrame operators: aggregation, cleaning, joins, text, models."""
