"""Data layouts shared by every job: the ride record, the topic envelope and result columns.

Column names are part of the published data. The ride fields are in value-schema order, which is
also the position order of the CSV export and the field order of the Avro ride record.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 ride fields in value-schema order, with their Spark types.
RIDE_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.FloatType()),
    ("rate_code_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.FloatType()),
    ("extra", T.FloatType()),
    ("mta_tax", T.FloatType()),
    ("tip_amount", T.FloatType()),
    ("tolls_amount", T.FloatType()),
    ("improvement_surcharge", T.FloatType()),
    ("total_amount", T.FloatType()),
    ("congestion_surcharge", T.FloatType()),
]

RIDE_COLUMNS: list[str] = [name for name, _ in RIDE_FIELDS]

RIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RIDE_FIELDS])

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The message envelope of a topic, as Spark's Kafka source exposes it. A topic table is a
# Parquet directory with exactly these columns.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS: list[str] = [f.name for f in ENVELOPE_SCHEMA.fields]
POSITION_COLUMNS: list[str] = ["topic", "partition", "offset"]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.LongType(), False),
        T.StructField("subject", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("schema_type", T.StringType(), False),
        T.StructField("schema", T.StringType(), False),
        T.StructField("registered_at", T.TimestampType(), False),
    ]
)

WINDOW_TYPE = T.StructType(
    [T.StructField("start", T.TimestampType(), True), T.StructField("end", T.TimestampType(), True)]
)

# Topic names of the ride stream and of the four published results.
RIDE_TOPIC = "taxi_rides"
ROUTE_STATS_TOPIC = "trip_stats"
PICKUP_COUNTS_TOPIC = "trip_pick_up_count_window"
DROPOFF_COUNTS_TOPIC = "trip_drop_off_count_window"
ROUTE_WINDOW_STATS_TOPIC = "trip_stats_window"


def key_subject(topic: str) -> str:
    """Registry subject of a topic's message keys."""
    return f"{topic}-key"


def value_subject(topic: str) -> str:
    """Registry subject of a topic's message values."""
    return f"{topic}-value"
