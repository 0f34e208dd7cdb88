"""Spark schemas of the raw events, the landing zone, the fact table and the dimensions."""

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

COMMON = T.StructType(
    [
        T.StructField("userId", S),
        T.StructField("verb", S),
        T.StructField("object", S),
        T.StructField("product", S),
        T.StructField("timestamp", S),
    ]
)

CONTEXT = T.StructType(
    [
        T.StructField("session_id", S),
        T.StructField(
            "device",
            T.StructType([T.StructField("os", S), T.StructField("app_version", S)]),
        ),
        T.StructField("locale", S),
    ]
)

RESULT = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("response", S),
    ]
)

# One element of a delivered JSON array file.
RAW_EVENT = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("common", COMMON),
        T.StructField("context", CONTEXT),
        T.StructField("tags", T.ArrayType(S)),
        T.StructField("result", RESULT),
    ]
)

# A raw element together with the file it came from and its position there.
DELIVERED_EVENT = T.StructType(
    RAW_EVENT.fields
    + [T.StructField("file_name", S), T.StructField("pos", T.IntegerType())]
)

FACT_EVENTS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("user_id", S),
        T.StructField("verb", S),
        T.StructField("object", S),
        T.StructField("product", S),
        T.StructField("time_stamp", TS),
        T.StructField("batch_date", S),
        T.StructField("elt_created_at", TS),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_EVENTS.fields]

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_sk", T.LongType()),
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("subject_area", S),
        T.StructField("grade_range", S),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", TS),
    ]
)

DIM_OBJECT = T.StructType(
    [
        T.StructField("object_sk", T.LongType()),
        T.StructField("object_type", S),
        T.StructField("object_category", S),
        T.StructField("is_interactive", T.BooleanType()),
    ]
)

DIM_VERB = T.StructType(
    [
        T.StructField("verb_sk", T.LongType()),
        T.StructField("verb", S),
        T.StructField("verb_category", S),
        T.StructField("is_active", T.BooleanType()),
    ]
)

DIM_USER = T.StructType(
    [
        T.StructField("user_sk", T.LongType()),
        T.StructField("user_id", S),
        T.StructField("first_name", S),
        T.StructField("last_name", S),
        T.StructField("email", S),
        T.StructField("user_type", S),
        T.StructField("grade_level", S),
        T.StructField("school_id", S),
        T.StructField("effective_date", TS),
        T.StructField("expiration_date", TS),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]
)

USER_COLUMNS = [f.name for f in DIM_USER.fields]

# The six user attributes a roster change carries.
USER_ATTRIBUTES = ["first_name", "last_name", "email", "user_type", "grade_level", "school_id"]
