"""TTLs, limits and key names that serving store consumers and the HTTP receiver depend on."""

from datetime import timedelta

# Time to live for each entry type, measured from when the entry is written.
SEEN_TTL = timedelta(hours=24)
DELIVERY_TTL = timedelta(hours=24)
LATEST_TTL = timedelta(seconds=3600)
BUCKET_TTL = timedelta(seconds=900)
LEADERBOARD_TTL = timedelta(seconds=120)

# Key names in the serving store. Each prefix is followed by a content ID or a minute.
LATEST_PREFIX = "content:last:"
COUNTER_PREFIX = "content:count:"
BUCKET_PREFIX = "top:content:bucket:"
LEADERBOARD_KEY = "top:content:10m"

# Leaderboard window length in whole minutes, and the number of entries shown to readers.
LEADERBOARD_WINDOW_MINUTES = 10
LEADERBOARD_SIZE = 11

# Batch size and timeouts for requests to the external receiver.
EVENTS_PER_REQUEST = 500
BATCH_REQUEST_TIMEOUT = timedelta(seconds=2)
SINGLE_REQUEST_TIMEOUT = timedelta(seconds=3)

# Live streams: the micro-batch trigger interval and the latency target for the serving store.
LIVE_TRIGGER = "1 second"
FRESHNESS_TARGET = timedelta(seconds=5)
