"""Reporting period for the standard reports. Use the ``run_`` entry points for other dates."""

from datetime import date

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 6, 30)
# Models are trained on data before this date and evaluated on the two weeks starting on it.
HOLDOUT_START = date(2024, 6, 17)
