"""Declared schemas of the lending feeds.

Batch and streaming readers apply these instead of inferring types, so a
malformed file cannot silently change a column's type and streams restart
with the same columns.
"""

from pyspark.sql import types as T

S, D, DT, TS, I, L = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
    T.IntegerType(),
    T.LongType(),
)


def struct_of(*fields) -> T.StructType:
    """A struct of nullable ``(name, type)`` fields."""
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Historic loan application files.
LOAN_HISTORIC = struct_of(
    ("application_id", S), ("customer_id", S), ("loan_amount", D),
    ("status", S), ("application_date", DT), ("channel", S),
)

# Historic customer profile files.
CUSTOMER_HISTORIC = struct_of(
    ("customer_id", S), ("name", S), ("email", S), ("phone", S),
    ("dob", DT), ("created_at", TS), ("is_deleted", S),
)

# Transaction fields carried in each message of the transaction topic.
TRANSACTION_MESSAGE = struct_of(
    ("transaction_id", S), ("customer_id", S), ("amount", D),
    ("currency", S), ("timestamp", TS), ("status", S),
)

# Kafka-shaped message log (key and value are raw bytes).
MESSAGE_LOG = struct_of(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", I), ("offset", L), ("timestamp", TS), ("timestampType", I),
)

# Columns every landed file carries about its own arrival.
LANDING = (("landed_at", TS), ("landing_file", S))

# Incremental loan change feed.
LOAN_UPDATE = struct_of(
    ("application_id", S), ("customer_id", S), ("loan_amount", D),
    ("loan_type", S), ("application_status", S),
    ("last_updated_at", TS), ("created_at", TS),
)

# Incremental customer profile feed; gender and age are optional inputs.
CUSTOMER_UPDATE = struct_of(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
    ("phone_number", S), ("address", S), ("date_of_birth", DT),
    ("created_at", TS), ("last_updated_at", TS), ("gender", S), ("age", I),
)

# Incremental transaction feed.
TRANSACTION_UPDATE = struct_of(
    ("transaction_id", S), ("customer_id", S), ("amount", D),
    ("currency", S), ("timestamp", TS), ("status", S), ("last_updated_at", TS),
)

# Customer risk records returned by the partner risk API.
RISK = struct_of(
    ("customer_id", S), ("risk_score", D), ("risk_category", S),
    ("risk_score_timestamp", TS),
)

# Metadata of one pull from the risk API.
PULL = (("pulled_at", TS), ("batch_file", S))

# Responses of the paged historic credit-score API.
SCORE_PAGE_RESPONSE = struct_of(
    ("page", L), ("attempt", I), ("http_status", I), ("fetched_at", TS), ("body", S),
)

# Body of one score page.
SCORE_PAGE_BODY = T.StructType([
    T.StructField("page", L, True),
    T.StructField("page_size", L, True),
    T.StructField("scores", T.ArrayType(struct_of(
        ("customer_id", S), ("score", L), ("bureau", S), ("as_of", DT),
    )), True),
])

# Compute usage records.
BILLING_USAGE = struct_of(
    ("record_id", S), ("usage_start_time", TS), ("usage_end_time", TS),
    ("user_name", S), ("cluster_name", S), ("cluster_type", S), ("dbu_usage", D),
)


def with_fields(schema: T.StructType, *extra) -> T.StructType:
    """``schema`` plus nullable ``(name, type)`` fields."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in extra])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
