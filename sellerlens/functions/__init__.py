"""Column builders: rates, percentiles, dates, safe casts and payload keys."""
