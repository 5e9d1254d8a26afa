"""Default thresholds and constants of the trip study.

Every operator takes these as arguments, so a caller can change them.
"""

# Plausible meter time in seconds: 3 minutes to 6 hours, both ends included.
MIN_DURATION_S = 180
MAX_DURATION_S = 21600

# City box in degrees, edges included.
MIN_LONGITUDE = -74.03
MAX_LONGITUDE = -73.75
MIN_LATITUDE = 40.63
MAX_LATITUDE = 40.85

# Mean Earth radius for great-circle distances, km.
EARTH_RADIUS_KM = 6371.0

# Temporal holdout: trips picked up before this date train the models.
SPLIT_DATE = "2025-06-24"
# Training rows from this date on are held back to choose a model's size.
VALIDATION_DATE = "2025-06-17"
# Day-of-month cut of the legacy holdout.
SPLIT_DAY_OF_MONTH = 24

# Bins of the log-duration histogram.
HISTOGRAM_BINS = 30

# Seed used for every randomised fit.
SEED = 1234

# Weekday names for day_of_month % 7 in the legacy calendar, index 0 to 6
# (right only for a month that starts on a Wednesday).
LEGACY_WEEKDAY_NAMES = (
    "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday", "Monday",
)
# Days of month the legacy calendar calls weekend.
LEGACY_WEEKEND_DAYS = (4, 5)

# Pickup hours that count as rush hour on a weekday.
RUSH_HOURS = (8, 9, 15, 16, 17, 18, 19)

# Upper bound on centres or category values turned into literal column
# expressions; the tables holding them are checked against it before use.
MAX_LITERAL_ROWS = 1000

# Upper bound on rows of a lookup table that may be broadcast to every task
# (lookups here are hours, file headers or cluster statistics: at most a few
# hundred bytes a row, so this keeps a broadcast to tens of megabytes).
MAX_BROADCAST_ROWS = 100_000

# Rows that a seeded fit reads in one partition, and the fewest partitions it has.
# A forest of 100 trees keeps about 2.3 KB for each row while it grows.
ROWS_PER_FIT_PARTITION = 300_000
MIN_FIT_PARTITIONS = 8
