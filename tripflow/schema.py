"""Schemas, column names and code labels of the trip datasets.

Every dataset is a flat table. Raw monthly drops arrive in the publisher's
layout (19 columns); the loaded trip table uses snake_case names and adds two
derived measures; staging adds labels and zone names; the fact table and the
monthly summary are projections and aggregates of staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The publisher's current 19-column layout, in file order.
PUBLISHER_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]
PUBLISHER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PUBLISHER_FIELDS])
PUBLISHER_COLUMNS = [n for n, _ in PUBLISHER_FIELDS]

# Columns that must be present and non-NULL (and not NaN) for a record to be kept.
REQUIRED_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]

# Publisher column name -> loaded (snake_case) column name.
COLUMN_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "RatecodeID": "ratecode_id",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "payment_type": "payment_type",
    "fare_amount": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
    "Airport_fee": "airport_fee",
}

LOADED_FIELDS: list[tuple[str, T.DataType]] = [
    (COLUMN_RENAMES[n], t) for n, t in PUBLISHER_FIELDS
] + [
    ("trip_duration_minutes", T.DoubleType()),
    ("cost_per_mile", T.DoubleType()),
]
LOADED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOADED_FIELDS])
LOADED_COLUMNS = [n for n, _ in LOADED_FIELDS]
PARTITION_COLUMNS = ["year", "month"]

# Code labels used by staging; any other code, and NULL, maps to UNKNOWN.
UNKNOWN = "Unknown"
PAYMENT_TYPE_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
VENDOR_LABELS = {1: "Creative Mobile Technologies", 2: "VeriFone"}
RATECODE_LABELS = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}
STORE_AND_FWD_LABELS = {"Y": "Store and Forward", "N": "Live Trip"}

# Staging: the 21 loaded columns (total_amount after airport_fee), labels, zones, month.
STAGING_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
    "trip_duration_minutes",
    "cost_per_mile",
    "payment_type_desc",
    "vendor_name",
    "ratecode_desc",
    "store_and_fwd_desc",
    "pu_borough",
    "pu_zone",
    "do_borough",
    "do_zone",
    "trip_month",
]

FACT_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "trip_month",
    "vendor_id",
    "vendor_name",
    "pu_location_id",
    "pu_borough",
    "pu_zone",
    "do_location_id",
    "do_borough",
    "do_zone",
    "passenger_count",
    "payment_type",
    "payment_type_desc",
    "ratecode_id",
    "ratecode_desc",
    "store_and_fwd_flag",
    "store_and_fwd_desc",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
    "cost_per_mile",
    "tip_pct",
]

# What two fact rows must agree in to be the same trip; all other fact columns follow from these.
TRIP_IDENTITY = [
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_id",
    "pu_location_id",
    "do_location_id",
    "passenger_count",
    "payment_type",
    "ratecode_id",
    "store_and_fwd_flag",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
]

SUMMARY_KEYS = ["trip_month", "vendor_name", "payment_type_desc", "pu_borough"]

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# Accepted payment labels checked on staging.
ACCEPTED_PAYMENT_LABELS = ["Credit Card", "Cash", "No Charge", "Dispute", "Unknown"]

# Order of the cleaning rules; a removed record is tagged with the first it fails.
REJECT_REASONS = [
    "missing_required",
    "negative_fare",
    "negative_total",
    "distance_out_of_range",
    "bad_passenger_count",
    "outside_month",
]
