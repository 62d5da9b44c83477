"""Reference SQL (DuckDB) for the demand funnel table.

States the table part by part: weekly sums, per-week averages by retail
quarter and by retail year, and the trailing four weeks, each over complete
weeks only and stacked with UNION ALL.
"""

from __future__ import annotations

AUDIENCE = "vertical, category, traffic_group, traffic_source, viewer_type, buyer_type, buyer_segment"

_WEEKS = """(
    SELECT DISTINCT retail_year, retail_week, retail_quarter, week_name, week_age, quarter_age, year_age
    FROM calendar_day
)"""

_LAST = f"(SELECT quarter_age, year_age FROM {_WEEKS} WHERE week_age = -1)"

_BASE = f"""(
    SELECT d.*, w.retail_quarter, w.week_name, w.week_age, w.quarter_age, w.year_age
    FROM demand_weekly d JOIN {_WEEKS} w USING (retail_year, retail_week)
    WHERE w.week_age <= -1
)"""


def _part(label: str, timeframe: str, where: str, per_week: bool) -> str:
    def measure(c: str) -> str:
        if per_week:
            return f"sum({c})::DOUBLE / count(DISTINCT retail_week) AS {c}"
        return f"sum({c})::DOUBLE AS {c}"
    measures = ", ".join(measure(c) for c in ("views", "quality_views", "bidding_views", "buying_views",
                                               "items_bought", "gmv"))
    return f"""
SELECT {label} AS label, '{timeframe}' AS timeframe, {AUDIENCE}, year_age, site_id, {measures},
       sum(overall_bidding_views)::BIGINT AS overall_bidding_views
FROM {_BASE} b
WHERE {where}
GROUP BY 1, 2, {AUDIENCE}, year_age, site_id"""


DEMAND_FUNNEL_ROLLUP = " UNION ALL ".join([
    _part("week_name", "Retail Week", "year_age IN (0, -1)", False),
    _part(f"retail_year::VARCHAR || 'Q' || retail_quarter::VARCHAR "
          f"|| CASE WHEN quarter_age = {_LAST.replace('quarter_age, year_age', 'quarter_age')} THEN 'TW' ELSE '' END",
          "Retail Quarter", "year_age IN (0, -1)", True),
    _part(f"retail_year::VARCHAR || CASE WHEN year_age = {_LAST.replace('quarter_age, year_age', 'year_age')} "
          f"THEN 'YTW' ELSE '' END", "Retail Year", "year_age >= -1", True),
    _part("'T4W'", "Retail Week", "week_age BETWEEN -5 AND -2", True),
])
