"""Small input tables built inside tests; every trip, driver and place here is made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import LOCATION_SCHEMA, STATE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA, VEHICLE_SCHEMA
from tripflow.sources.tables import Dimensions

STATES = [(1, "completo"), (2, "en curso"), (3, "planificado"), (4, "reprogramado"), (5, "cancelado")]
LOCATIONS = [(1, "Uno", "-34,5", "-58,5"), (2, "Dos", "-34,7", "-58,3")]
VEHICLES = [
    (1, "Van", "11 l / 100 km", "14 l / 100 km"),
    (2, "Truck", "27 l / 100 km", "34 l / 100 km"),
    (3, "Car", "5,4 l / 100km", "7,9 l / 100km"),
]

BASE = dict(
    id_viaje=1,
    origen_viaje=1.0,
    destino_viaje=2.0,
    estado_actual=1.0,
    tipo_vehiculo=1.0,
    nombre_chofer="Ana",
    apellido_chofer="Paz",
    start_date="2023-03-01",
    start_time="08:00:00",
    end_date="2023-03-01",
    end_time="08:30:00",
    last_update="2023-03-02",
)


def trip(**changes) -> tuple:
    row = {**BASE, **changes}
    return tuple(row[c] for c in TRIP_COLUMNS)


def trips(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def dims(spark: SparkSession, locations=LOCATIONS, states=STATES, vehicles=VEHICLES) -> Dimensions:
    return Dimensions(
        spark.createDataFrame(states, STATE_SCHEMA),
        spark.createDataFrame(locations, LOCATION_SCHEMA),
        spark.createDataFrame(vehicles, VEHICLE_SCHEMA),
    )
