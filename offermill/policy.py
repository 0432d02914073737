"""The catalog's business settings."""

from datetime import timedelta

# Offer constraints: maximum image count, default extension for images without a media type,
# minimum title length, and the length to which titles and supplier names are truncated.
MAX_PICTURES_PER_OFFER = 3
DEFAULT_PICTURE_EXTENSION = "jpg"
MIN_TITLE_LENGTH = 3
MAX_LABEL_LENGTH = 100

# Maximum messages per topic poll, and the polling interval.
POLL_SIZE = 4000
POLL_INTERVAL = "2 minutes"
# Maximum rows per read from a file backlog, unless a single batch exceeds this limit.
READ_SIZE = 1_000_000

# Load timestamps are stored in warehouse local time, which is ahead of UTC by this offset.
WAREHOUSE_UTC_OFFSET = timedelta(hours=3)

# Inactivity period after which a supplier is idle, and the minimum file age for cleanup.
IDLE_THRESHOLD = timedelta(days=7)
UPLOAD_GRACE_PERIOD = timedelta(hours=24)

# Weekly job schedule, as an offset from Monday 00:00 in warehouse local time.
WEEKLY_REPORT_AT = timedelta(days=4, hours=23)
