"""Dates that define the analyses: the event, the reference month and windows."""

import calendar
import datetime as dt

EVENT_DATE = dt.date(2022, 11, 30)        # the event whose effect is measured
REFERENCE_MONTH = dt.date(2022, 11, 1)    # omitted month in event studies; rebasing base
PANEL_START = dt.date(2021, 1, 1)         # first month of the monthly estimation panels
SHARE_PANEL_END = dt.date(2026, 5, 1)     # last month of the remote-share panel
INDEX_START = dt.date(2022, 1, 1)         # first month of the rebased indices
LATE_START = dt.date(2026, 3, 1)          # late range for base-to-late changes
LATE_END = dt.date(2026, 6, 1)
BASELINE_START = dt.date(2021, 1, 1)      # baseline year for the remote share
BASELINE_END = dt.date(2021, 12, 1)
OLS_CUTOFF = dt.date(2020, 3, 1)          # series fits use months strictly before this
LATE_DELIVERY_DAYS = 7                    # a delivery later than this many days is late
DEFAULT_SECTOR = "General Management"     # label of codes no rule matches


def calendar_month_end(day: dt.date) -> dt.date:
    """The last day of a date's month."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
