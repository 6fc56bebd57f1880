"""Default date parameters for queries."""

from datetime import date

# Start date for vendor requests, and the as-of date used in place of the current date.
FEED_START = date(2025, 10, 10)
AS_OF = date(2025, 11, 28)

# The trend model is trained on outcomes before this date and evaluated from this date onward.
TREND_CUTOFF = date(2025, 10, 1)
