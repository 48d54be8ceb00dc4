"""Fixed schemas of the tables the library reads and writes.

Sources are always read with these schemas, never inferred, so that a file
missing a column (a legacy message file has no ``headers``) reads as NULL and
a drifted file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

MESSAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
])

LEGACY_MESSAGE = T.StructType(MESSAGE.fields[:5])

MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]

DELIVERY = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("relay", T.StringType()),
])

RAW_CHANGE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

ACCOUNT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ACCOUNT_COLUMNS = [f.name for f in ACCOUNT.fields]
ACCOUNT_FIELDS = ACCOUNT_COLUMNS[1:]

DECODED_CHANGE = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("op", T.StringType())]
    + ACCOUNT.fields
    + [T.StructField("captured_at", T.TimestampType())]
)

REJECTED_CHANGE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

TRANSFER = T.StructType([
    T.StructField("transfer_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("counterparty_account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("settled_at", T.TimestampType()),
])

TOPIC = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("headers_opt_in", T.BooleanType()),
    T.StructField("opted_in_at", T.TimestampType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("retention_hours", T.IntegerType()),
])

INSTANT_PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("payer_id", T.LongType()),
    T.StructField("payee_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("paid_at", T.TimestampType()),
])

RELAY_PROBE = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("relay", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("round_trip_ms", T.DoubleType()),
])

TABLES = {
    "outbox_messages": MESSAGE,
    "legacy_messages": LEGACY_MESSAGE,
    "deliveries": DELIVERY,
    "account_changes": RAW_CHANGE,
    "account_snapshot": ACCOUNT,
    "transfers": TRANSFER,
    "topics": TOPIC,
    "instant_payments": INSTANT_PAYMENT,
    "relay_probes": RELAY_PROBE,
}
