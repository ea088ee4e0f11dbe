"""Reading ;-separated files with a header."""

from __future__ import annotations

import os
import tempfile

import pytest

from tripflow.schemas import LOCATION_SCHEMA, TRIP_SCHEMA, VEHICLE_SCHEMA
from tripflow.sources.delimited import read_delimited


def write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tripflow-csv-")
    path = os.path.join(folder, "data.csv")
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))
    return path


def test_ids_bind_by_header_and_null_tokens(spark):
    # Made-up export: byte-order mark, CRLF line ends, no final newline, columns out of order.
    text = (
        "\ufefflast_update;id_viaje;origen_viaje;destino_viaje;estado_actual;tipo_vehiculo;nombre_chofer;apellido_chofer;"
        "start_date;start_time;end_date;end_time\r\n"
        "2023-03-02;7.0;1003.0;NA;;2;Ana;Paz;2023-03-01;08:00:00;2023-03-01;08:30:00\r\n"
        "2023-03-03;8;1003;1004;NULL;2;Bea;NA;2023-03-01;08:00:00;;08:30:00"
    )
    rows = {r["id_viaje"]: r for r in read_delimited(spark, write(text), TRIP_SCHEMA).collect()}
    assert sorted(rows) == [7, 8]
    assert (rows[7]["origen_viaje"], rows[7]["destino_viaje"], rows[7]["estado_actual"]) == (1003.0, None, None)
    assert rows[7]["last_update"] == "2023-03-02" and rows[7]["end_time"] == "08:30:00"
    assert rows[8]["apellido_chofer"] is None and rows[8]["end_date"] is None and rows[8]["estado_actual"] is None


def test_dimension_file(spark):
    text = "\ufeffid;tipo;consumo_urbano;consumo_120kmh\r\n1;Pick-up;11 l / 100 km;14 l / 100 km\r\n3;Auto;6,7 l / 100 km;8,8 l / 100 km"
    got = [tuple(r) for r in read_delimited(spark, write(text), VEHICLE_SCHEMA).orderBy("id").collect()]
    assert got == [(1, "Pick-up", "11 l / 100 km", "14 l / 100 km"), (3, "Auto", "6,7 l / 100 km", "8,8 l / 100 km")]


def test_each_file_binds_by_its_own_header(spark):
    path = write("id;nombre;lat;long\n1;Norte;-34,5;-58,4\n")
    with open(os.path.join(os.path.dirname(path), "more.csv"), "w") as fh:
        fh.write("long;id;lat;nombre\n-60,1;2;-31,2;Sur\n")
    got = [tuple(r) for r in read_delimited(spark, os.path.dirname(path), LOCATION_SCHEMA).orderBy("id").collect()]
    assert got == [(1, "Norte", "-34,5", "-58,4"), (2, "Sur", "-31,2", "-60,1")]


def test_vehicle_headers_with_spaces(spark):
    text = "\ufeffid;tipo;consumo urbano;consumo a 120km/hr\n1;Auto;6 l / 100 km;8 l / 100 km\n"
    assert [tuple(r) for r in read_delimited(spark, write(text), VEHICLE_SCHEMA).collect()] == [(1, "Auto", "6 l / 100 km", "8 l / 100 km")]


def test_missing_column_is_refused(spark):
    with pytest.raises(ValueError, match="long"):
        read_delimited(spark, write("id;nombre;lat\n1;Norte;-34,5\n"), LOCATION_SCHEMA)
