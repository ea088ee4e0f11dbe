"""Declared schemas and column lists of the trip tables and the fact table."""

from pyspark.sql import types as T

TRIP_COLUMNS = [
    "id_viaje",
    "origen_viaje",
    "destino_viaje",
    "estado_actual",
    "tipo_vehiculo",
    "nombre_chofer",
    "apellido_chofer",
    "start_date",
    "start_time",
    "end_date",
    "end_time",
    "last_update",
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("id_viaje", T.LongType()),
        T.StructField("origen_viaje", T.DoubleType()),
        T.StructField("destino_viaje", T.DoubleType()),
        T.StructField("estado_actual", T.DoubleType()),
        T.StructField("tipo_vehiculo", T.DoubleType()),
        T.StructField("nombre_chofer", T.StringType()),
        T.StructField("apellido_chofer", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("last_update", T.StringType()),
    ]
)

# Id columns of a trip; the three nullable ones are filled with medians.
TRIP_ID_COLUMNS = ["origen_viaje", "destino_viaje", "estado_actual", "tipo_vehiculo"]
IMPUTED_COLUMNS = ["destino_viaje", "estado_actual", "tipo_vehiculo"]
NUMERIC_TRIP_COLUMNS = ["id_viaje"] + TRIP_ID_COLUMNS

FACT_COLUMNS = [
    "id_trip",
    "start",
    "end_trip",
    "state",
    "vehicle_type",
    "name",
    "start_datetime",
    "duration",
    "kilometers_traveled",
    "average_speed",
    "theoretical_consumption",
    "last_update",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id_trip", T.LongType()),
        T.StructField("start", T.StringType()),
        T.StructField("end_trip", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_datetime", T.TimestampNTZType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("kilometers_traveled", T.DoubleType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("theoretical_consumption", T.DoubleType()),
        T.StructField("last_update", T.DateType()),
    ]
)

# Text columns of the fact table limited to VARCHAR(255) in the relational target.
FACT_TEXT_COLUMNS = ["start", "end_trip", "state", "vehicle_type", "name"]
FACT_TEXT_LIMIT = 255

STATE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("descripcion", T.StringType())]
)
LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("long", T.StringType()),
    ]
)
VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tipo", T.StringType()),
        T.StructField("consumo_urbano", T.StringType()),
        T.StructField("consumo_120kmh", T.StringType()),
    ]
)

FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Labels the load rules key on, compared exactly (case and spaces significant).
COMPLETED_LABEL = "completo"
CANCELLED_LABEL = "cancelado"
