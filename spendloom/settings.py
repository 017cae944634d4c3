"""Default run parameters. A scheduler overrides these for each run."""

from datetime import date, datetime, time

from spendloom.functions.dates import DayRange

REPORT_DAY = date(2024, 2, 7)
RUN_STAMP = datetime.combine(REPORT_DAY, time.min)

# Date range for which every active account is expected to have been pulled.
PULL_DAYS = DayRange(date(2023, 12, 4), date(2024, 2, 11))
BACKFILL_DAYS = DayRange(date(2024, 1, 1), date(2024, 1, 31))

# Cutoff timestamps for successive runs of the ad set summary; None reads all available data.
SUMMARY_CUTOFFS = (datetime(2024, 1, 15, 12, 30), datetime(2024, 2, 8, 12, 30), None)

# Inclusive end dates of the models' training data.
COHORT_TRAINING_END = date(2024, 1, 23)
AUDIENCE_TRAINING_END = date(2024, 2, 4)

# The app edition that paid acquisition targets.
EDITION = "en_US"

# Networks and campaigns excluded from the CSV export.
EXCLUDED_NETWORK_PATTERN = "liftoff"
BLOCKED_CAMPAIGNS = ("blocked_a", "blocked_b")
