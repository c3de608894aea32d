"""Fixed schemas of the inputs and of the stored position table."""

from pyspark.sql import types as T

META_SCHEMA = T.StructType([
    T.StructField("MMSI", T.LongType()),
    T.StructField("ShipName", T.StringType()),
    T.StructField("time_utc", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

POSITION_BODY_SCHEMA = T.StructType([
    T.StructField("Mmsi", T.LongType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("Sog", T.DoubleType()),
    T.StructField("Cog", T.DoubleType()),
    T.StructField("TrueHeading", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("PositionReport", POSITION_BODY_SCHEMA),
    T.StructField("ShipStaticData", T.StructType([T.StructField("Type", T.StringType())])),
])

# One receiver message as it appears in an envelope file.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("MessageType", T.StringType()),
    T.StructField("MetaData", META_SCHEMA),
    T.StructField("Message", MESSAGE_SCHEMA),
])

# A message of a parsed envelope file. A file without messages has one row without a position.
PARSED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("unreadable", T.BooleanType()),
    T.StructField("position", T.LongType()),
    *ENVELOPE_SCHEMA,
])

# The nine-column flat export layout.
FLAT_REPORT_SCHEMA = T.StructType([
    T.StructField("mmsi", T.LongType()),
    T.StructField("ship_name", T.StringType()),
    T.StructField("ship_type_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("sog", T.DoubleType()),
    T.StructField("cog", T.DoubleType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

# Data columns of a stored position, in table order.
DATA_COLUMNS = ["mmsi", "ship_name", "ship_category", "latitude", "longitude",
                "sog", "cog", "heading", "timestamp"]

TRACKING_COLUMNS = ["id"] + DATA_COLUMNS

TRACKING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mmsi", T.LongType()),
    T.StructField("ship_name", T.StringType()),
    T.StructField("ship_category", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("sog", T.DoubleType()),
    T.StructField("cog", T.DoubleType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

# The four categories a stored row may carry.
CATEGORIES = ["Fishing", "Cargo", "Tanker", "Other"]
