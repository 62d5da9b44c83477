"""The reports and metric tables, each a DataFrame plan over the input tables."""
