"""Defaults shared by the jobs: topic names, window shape, watermark, record format."""

# Topics the producers publish to.
POST_TOPIC = "tweets"
EU_POST_TOPIC = "tweets_eu"
RECORD_TOPIC = "tweets_text"
CLEAN_POST_TOPIC = "tweets_clean"

# The columns a topic source delivers, in the order Spark's Kafka source uses.
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
ENVELOPE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
# One record of a topic is named by these three columns.
RECORD_KEY = ["topic", "partition", "offset"]
# Arrival order of records on a topic.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

# Sliding windows: 7 minutes long, starting every 3 minutes, aligned to the epoch.
WINDOW_SIZE = "7 minutes"
WINDOW_SLIDE = "3 minutes"
# Rows whose event time trails the newest one by more than this are late.
WATERMARK_DELAY = "7 minutes"
WATERMARK_DELAY_SECONDS = 7 * 60

# Micro-batch interval of the per-batch jobs.
BATCH_INTERVAL = "3 seconds"
BATCH_INTERVAL_SECONDS = 3

# Rows shown per micro-batch by the preview sink.
PREVIEW_ROWS = 10

# Search index resource written by the index sinks.
INDEX_RESOURCE = "tweets-time/output"

# Largest epoch-millisecond value that still maps to a timestamp: 9999-12-31 23:59:59.999 UTC.
MAX_EVENT_MILLIS = 253402300799999

# State partitions of a stateful stream, kept for the life of its checkpoint.
STATE_PARTITIONS = 16
# Keys among which the offsets of one topic partition are dealt when copies are removed from a stream.
OFFSET_LANES = 16

# Lookup tables are broadcast only when they hold at most this many rows and bytes.
BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
