"""Reference SQL (DuckDB) for the retail calendar readers.

The generated calendar must equal the deployment calendar on its own range.
"""

from __future__ import annotations

RETAIL_CALENDAR = "SELECT * FROM calendar_day"

CURRENT_RETAIL_WEEKS = """
SELECT DISTINCT week_start, week_end, week_name, week_age FROM calendar_day WHERE week_age IN (0, -1)"""
