"""Schemas and column groups of the sensor network tables used by the built-in jobs."""

# The eight attributes of a reading, in file order, with their types.
ATTRIBUTE_TYPES = {
    "sensor_id": "bigint",
    "location_id": "bigint",
    "lat": "double",
    "lon": "double",
    "ts": "timestamp_ntz",
    "pressure": "double",
    "temperature": "double",
    "humidity": "double",
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
COORDINATES = ("lat", "lon")
MEASURES = ("pressure", "temperature", "humidity")

# Monthly files have an unnamed index column before the attributes.
FILE_TYPES = {"idx": "bigint", **ATTRIBUTE_TYPES}

# Column order of the cleaned monthly data.
CLEANED_COLUMNS = (
    "sensor_id",
    "location_id",
    "ts",
    *MEASURES,
    "file_month",
    *COORDINATES,
)

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, raw_line string"
FEED_SCHEMA = "delivery_id bigint, received_at timestamp_ntz, " + ", ".join(
    map(" ".join, ATTRIBUTE_TYPES.items())
)

# Columns of `readings` that hold ingestion metadata rather than measurements.
LOAD_COLUMNS = ("reading_id", "file_month")

SAMPLE_ATTRIBUTES = ("i1", "i2", "s1", "s2", "n1", "n2")

# Low-cardinality columns of `inspections`.
INSPECTION_CATEGORIES = (
    "area",
    "device_model",
    "maker",
    "firmware",
    "interval_s",
    "mount",
    "power_source",
    "indoor",
    "service_class",
    "test_type",
    "urgent",
    "fee",
)
INSPECTION_ATTRIBUTES = (
    "visit_id",
    "sensor_id",
    "location_id",
    "postcode",
    "district",
    *INSPECTION_CATEGORIES,
    "height_m",
    "checked_at",
    "remark",
)
