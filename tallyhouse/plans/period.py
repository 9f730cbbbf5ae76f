"""Fixed reporting dates for the predefined queries. No query uses the system clock, so results are reproducible."""

from datetime import UTC, date, datetime

AS_OF = date(2026, 9, 30)
LATEST_QUARTER = date(2026, 7, 1)
INTAKE_TIME = datetime(2026, 11, 1, tzinfo=UTC)
