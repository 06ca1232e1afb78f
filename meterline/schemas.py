"""Table layouts and the fixed values the trip jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# Services the pipeline loads; anything else in a request or a landing folder is ignored.
SERVICES = ("yellow", "green")
DEFAULT_SERVICES = ("yellow",)

# Monthly file names, e.g. yellow_tripdata_2024-01.parquet.
FILE_NAME_TEMPLATE = "{service}_tripdata_{month}.parquet"
FILE_MONTH_PATTERN = r"_tripdata_(\d{4}-\d{2})\.parquet$"

# Source column candidates per common column, first present name wins (case-sensitive).
PICKUP_COLUMNS = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COLUMNS = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}
NUMERIC_CANDIDATES = {
    "vendor_id": ("VendorID", "vendorid", "vendor_id"),
    "pickup_location_id": ("PULocationID", "pu_location_id"),
    "dropoff_location_id": ("DOLocationID", "do_location_id"),
    "passenger_count": ("passenger_count",),
    "trip_distance_miles": ("trip_distance",),
    "payment_type_id": ("payment_type",),
    "fare_amount": ("fare_amount",),
    "tip_amount": ("tip_amount",),
    "tolls_amount": ("tolls_amount",),
    "total_amount": ("total_amount",),
}

# Trip key: first 15 hex digits of an MD5 digest, reduced modulo this bound.
TRIP_ID_MODULUS = 9_000_000_000_000_000

# Payment labels the report counts, compared exactly.
CASH_LABEL = "Cash"
CARD_LABEL = "Credit card"

# Staging business rules and outlier bounds.
MIN_PASSENGERS, MAX_PASSENGERS = 1, 6
MAX_TRIP_MILES = 80.0
MIN_TRIP_MINUTES, MAX_TRIP_MINUTES = 1, 180
MAX_SPEED_MPH = 70.0

HARMONISED_COLUMNS = [
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance_miles",
    "payment_type_id",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "file_name",
]

INGESTED_COLUMNS = [
    "trip_id",
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance_miles",
    "payment_type_id",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "source_month",
    "source_url",
    "loaded_at",
]

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("pickup_location_id", T.LongType()),
        T.StructField("dropoff_location_id", T.LongType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance_miles", T.DoubleType()),
        T.StructField("payment_type_id", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("source_month", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("loaded_at", T.StringType()),
    ]
)

TYPED_COLUMNS = [
    "trip_id",
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance_miles",
    "payment_type_id",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

DEDUPE_KEY = [
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
]

# Survivor order inside a de-duplication group, all descending.
SURVIVOR_ORDER = [
    "trip_id",
    "passenger_count",
    "trip_distance_miles",
    "payment_type_id",
    "tip_amount",
    "fare_amount",
    "total_amount",
]

DEDUPED_COLUMNS = [c for c in TYPED_COLUMNS if c != "tolls_amount"]

STAGED_COLUMNS = [
    "trip_id",
    "trip_date",
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_minutes",
    "avg_speed_mph",
    "payment_type_name",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "tip_rate_pct",
]

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance_miles", T.DoubleType()),
        T.StructField("trip_duration_minutes", T.LongType()),
        T.StructField("avg_speed_mph", T.DoubleType()),
        T.StructField("payment_type_name", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("tip_rate_pct", T.DoubleType()),
    ]
)

REPORT_MEASURES = [
    "trip_count",
    "total_passengers",
    "total_distance_miles",
    "avg_trip_duration_minutes",
    "avg_speed_mph",
    "gross_fare_amount",
    "total_tip_amount",
    "tip_rate_pct_card",
    "total_revenue_amount",
    "cash_trip_count",
    "card_trip_count",
    "card_trip_share_pct",
]

REPORT_COLUMNS = ["trip_date", "taxi_type", *REPORT_MEASURES]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("total_distance_miles", T.DoubleType()),
        T.StructField("avg_trip_duration_minutes", T.DoubleType()),
        T.StructField("avg_speed_mph", T.DoubleType()),
        T.StructField("gross_fare_amount", T.DoubleType()),
        T.StructField("total_tip_amount", T.DoubleType()),
        T.StructField("tip_rate_pct_card", T.DoubleType()),
        T.StructField("total_revenue_amount", T.DoubleType()),
        T.StructField("cash_trip_count", T.LongType()),
        T.StructField("card_trip_count", T.LongType()),
        T.StructField("card_trip_share_pct", T.DoubleType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("payment_type_name", T.StringType()),
    ]
)

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("expected", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
