"""Column layout of the raw request extract and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw extract's columns in delivery order, with the Spark type each one
# is typed to. Identifiers such as ZIP codes and building ids stay text so
# leading zeros survive.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("unique_key", T.LongType()),
    ("created_date", T.TimestampNTZType()),
    ("closed_date", T.TimestampNTZType()),
    ("agency", T.StringType()),
    ("agency_name", T.StringType()),
    ("complaint_type", T.StringType()),
    ("descriptor", T.StringType()),
    ("location_type", T.StringType()),
    ("incident_zip", T.StringType()),
    ("incident_address", T.StringType()),
    ("street_name", T.StringType()),
    ("cross_street_1", T.StringType()),
    ("cross_street_2", T.StringType()),
    ("intersection_street_1", T.StringType()),
    ("intersection_street_2", T.StringType()),
    ("address_type", T.StringType()),
    ("city", T.StringType()),
    ("landmark", T.StringType()),
    ("facility_type", T.StringType()),
    ("status", T.StringType()),
    ("due_date", T.TimestampNTZType()),
    ("resolution_description", T.StringType()),
    ("resolution_action_updated_date", T.TimestampNTZType()),
    ("community_board", T.StringType()),
    ("bbl", T.StringType()),
    ("borough", T.StringType()),
    ("x_coordinate_state_plane", T.LongType()),
    ("y_coordinate_state_plane", T.LongType()),
    ("open_data_channel_type", T.StringType()),
    ("park_facility_name", T.StringType()),
    ("park_borough", T.StringType()),
    ("vehicle_type", T.StringType()),
    ("taxi_company_borough", T.StringType()),
    ("taxi_pick_up_location", T.StringType()),
    ("bridge_highway_name", T.StringType()),
    ("bridge_highway_direction", T.StringType()),
    ("road_ramp", T.StringType()),
    ("bridge_highway_segment", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("location", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# System fields arrive from the open-data API with a leading colon.
SYSTEM_FIELDS = {":created_at": "created_at", ":updated_at": "updated_at"}

# Header of a delivered CSV page, as the API writes it.
CSV_HEADER: list[str] = [
    next((k for k, v in SYSTEM_FIELDS.items() if v == n), n) for n in RAW_NAMES
]

# The history table: every request type over many years, fewer columns.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.LongType(), True),
        T.StructField("created_date", T.TimestampNTZType(), True),
        T.StructField("complaint_type", T.StringType(), True),
        T.StructField("descriptor", T.StringType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("incident_zip", T.StringType(), True),
        T.StructField("bbl", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("slice_start", T.TimestampNTZType(), True),
        T.StructField("slice_end", T.TimestampNTZType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
