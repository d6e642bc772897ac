"""Default parameters of the scheduled jobs.

The dashboards report on the whole activity span unless told otherwise; the
stock reports and lookbacks are taken as of the span's last day.
"""

from __future__ import annotations

import datetime as dt

SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2025, 6, 30)
AS_OF = SPAN_END
NOW = dt.datetime(2025, 6, 30, 12, 0, 0)
LOOKBACK_DAYS = 30
# Logins without a sign-in since then are idle.
IDLE_SINCE = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
# Login that stands for the back-office system when a job writes rows itself.
SYSTEM_USER = "00000000-0000-4000-8000-000000000000"
