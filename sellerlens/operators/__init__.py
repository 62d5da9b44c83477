"""Reusable DataFrame operators: filters, joins, grain rollups and reshaping."""
