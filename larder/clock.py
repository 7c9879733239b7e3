"""Default business date and time for queries.

Results never depend on the wall clock, so reruns for a date are deterministic. Scheduled runs pass their own
``load_date`` or ``as_of``.
"""

from datetime import UTC, date, datetime

TODAY = date(2025, 6, 30)
NOW = datetime(2025, 6, 30, 18, 0, tzinfo=UTC)
