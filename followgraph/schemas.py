"""Schemas of the platform's messages, stores and tables."""

from pyspark.sql import types as T

#: A message as a stream source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

#: Topic names.
SIGNUP_TOPIC = "user-signups"
FOLLOW_TOPIC = "user-follow"
UNFOLLOW_TOPIC = "user-unfollow"
EDGE_TOPICS = {FOLLOW_TOPIC: "follow", UNFOLLOW_TOPIC: "unfollow"}

#: The user event published on the signup topic, field names as sent.
USER_EVENT_FIELDS = [
    ("userId", T.LongType()),
    ("cityId", T.IntegerType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("ts", T.LongType()),
    ("isActive", T.BooleanType()),
]
USER_EVENT = T.StructType([T.StructField(n, t) for n, t in USER_EVENT_FIELDS])

#: A node of the graph store: the user event's fields plus its labels.
GRAPH_NODE = T.StructType(USER_EVENT.fields + [T.StructField("labels", T.ArrayType(T.StringType()))])

#: A directed edge of the graph store: user1 follows user2 since since_ts.
GRAPH_EDGE = T.StructType([
    T.StructField("user1", T.LongType()),
    T.StructField("user2", T.LongType()),
    T.StructField("since_ts", T.LongType()),
])

#: A decoded follow or unfollow message.
EDGE_EVENT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("data", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("user1", T.LongType()),
    T.StructField("user2", T.LongType()),
    T.StructField("ts", T.LongType()),
])

#: Per-user counters as typed numbers.
USER_STATS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("followers", T.LongType()),
    T.StructField("followings", T.LongType()),
])

#: A key/value hash as the store holds it.
KEYED_HASH = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])

#: Key prefix of the counter hashes.
COUNTER_PREFIX = "followstats"

#: The wide clickstream row, twelve named columns.
CLICKSTREAM_COLUMNS = [
    ("ts", T.StringType()),
    ("user_id", T.StringType()),
    ("message_date", T.StringType()),
    ("user_agent", T.StringType()),
    ("partner_id", T.StringType()),
    ("partner_name", T.StringType()),
    ("init_session", T.BooleanType()),
    ("session_id", T.StringType()),
    ("page_type", T.StringType()),
    ("category", T.StringType()),
    ("cart_amount", T.StringType()),
    ("platform", T.StringType()),
]
CLICKSTREAM = T.StructType([T.StructField(n, t) for n, t in CLICKSTREAM_COLUMNS])

#: Label every onboarded user node carries.
ACTIVE_LABEL = "ActiveUsers"
