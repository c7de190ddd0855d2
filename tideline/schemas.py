"""Fixed schemas of the ingest: landed pages, normalized posts, log records, rejects.

Every reader applies one of these schemas explicitly, so nothing is inferred at
read time and a drifting upstream cannot change the shape of the output.
"""

from pyspark.sql import types as T

# The author as the platform delivers it inside a post.
RAW_USER = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

# One post element of a landed page, as delivered.
RAW_POST = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("retweeted", T.BooleanType()),
        T.StructField("user", RAW_USER),
    ]
)

# One landed poll response.
PAGE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("list_id", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("data", T.ArrayType(RAW_POST)),
    ]
)

# A raw JSON line of the older fetcher: the page without fetcher metadata.
PAGE_LINE = T.StructType(
    [
        T.StructField("list_id", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("data", T.ArrayType(RAW_POST)),
    ]
)

# The resolved author of a normalized post. Field names are the wire format.
AUTHOR = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

# The normalized post; field order and names are the published wire format.
POST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("author", AUTHOR),
        T.StructField("retweeted", T.BooleanType()),
    ]
)

POST_FIELDS = [f.name for f in POST.fields]

HEADER = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
)
HEADERS = T.ArrayType(HEADER)

# A published record as read back from the topic or the file log.
LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("headers", HEADERS),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The post table.
STORED_POST = T.StructType(
    POST.fields
    + [
        T.StructField("created_date", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

ATTRIBUTES = T.ArrayType(
    T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
    )
)

# The registry of lists to poll.
FOLLOWED_LIST = T.StructType(
    [
        T.StructField("list_id", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("owner_screen_name", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("poll_interval_s", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("attributes", ATTRIBUTES),
    ]
)

PAGE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# What the publisher noted about each try to send a record.
PUBLISH_RECEIPT = T.StructType(
    [
        T.StructField("send_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

# A set-aside page, line, post or record.
REJECT = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("list_id", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "timeline_pages": PAGE,
    "followed_lists": FOLLOWED_LIST,
    "page_lines": PAGE_LINES,
    "log_records": LOG,
    "stored_posts": STORED_POST,
    "publish_receipts": PUBLISH_RECEIPT,
}

DEFAULT_TOPIC = "twitter_de_content"
