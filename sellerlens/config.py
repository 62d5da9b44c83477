"""Shared configuration: seller dimensions, click rules and metric defaults.

Everything a job needs beyond its input tables lives here, so that reports and
rollups agree on one definition of a dimension, a click label or a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# The six seller dimensions every multi-grain table is keyed by.
DIMS = (
    "geography",
    "launch_phase",
    "category",
    "gmv_tier",
    "onboarding_method",
    "seller_background",
)

# The first four dimensions, used by the click-level setup reports.
DIMS4 = DIMS[:4]

# All twelve seller attributes carried by the metric-store fact tables.
ATTRS = DIMS + (
    "expected_gmv_tier",
    "seller_tenure",
    "lead_source",
    "seller_support_type",
    "onboarded_flag",
    "first_event_flag",
)

# Grain names of a multi-grain table, in publication order.
DAILY, WEEKLY, MONTHLY, OVERALL = "Daily", "Weekly", "Monthly", "Overall"

# Labels of the show-creation clicks, keyed by tracked action id (sid).
CREATE_CTA = "Create Event - CTA Click"
CREATE_FIRST_CTA = "Create First Event - CTA Click"
FORM_SAVE = "Event Form - Save as draft or Publish"
FORM_SAVE_SECONDARY = "Event Form - Save or Publish (secondary)"
EVENT_CLICK_LABELS = {
    "show.create.cta": CREATE_CTA,
    "show.create_first.cta": CREATE_FIRST_CTA,
    "show.form.save": FORM_SAVE,
    "show.form.save2": FORM_SAVE_SECONDARY,
}
CREATE_CLICK_LABELS = (CREATE_CTA, CREATE_FIRST_CTA)

# Listing-studio clicks: every sid under this prefix with a CLICK action, plus
# the module impression (a VIEW); the label is the sid itself.
LISTING_PREFIX = "listing."
LISTING_MODULE_VIEW = "listing.module.view"
LISTING_START_SIDS = ("listing.create.start", "listing.import.start")
LISTING_DONE_SIDS = ("listing.create.done", "listing.import.done")
IMPORT_SIDS = (
    "listing.import.start",
    "listing.import.csv",
    "listing.import.sheet",
    "listing.import.prior",
    "listing.import.bulk",
    "listing.import.other",
)

# Navigation clicks.
SHOWS_PAGE_VIEW_SID = "nav.shows_page.view"
STUDIO_ENTER_SID = "nav.studio.enter"
NAV_MENU_PREFIX = "nav.menu."
SHOWS_PAGE_IMPRESSION = "Shows Page Impression"
STUDIO_ENTRY = "Studio Entry"

# Creating apps whose listings count as express listings.
EXPRESS_APP_IDS = (41, 42)
# Listing category (trimmed, case ignored) that marks a case-break listing.
CASE_BREAK_CATEGORY = "case break"

# Accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


@dataclass(frozen=True)
class MetricConfig:
    """Run parameters shared by the jobs.

    ``as_of`` replaces "today": lags and look-backs count back from it and
    calendar ages are measured from the retail periods that contain it.
    """

    as_of: date
    since: date | None = None
    site_id: int = 0
    lag_days: int = 2
    recent_days: int = 365
    week_ages: tuple[int, ...] | None = (0, -1)
    streamed_within_days: int = 14
    express_app_ids: tuple[int, ...] = EXPRESS_APP_IDS
    case_break_category: str = CASE_BREAK_CATEGORY
    dims: tuple[str, ...] = field(default=DIMS)

    @property
    def load_day(self) -> date:
        """The day a daily load covers: ``as_of`` minus the arrival lag."""
        from datetime import timedelta

        return self.as_of - timedelta(days=self.lag_days)
