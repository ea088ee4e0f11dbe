"""Parsing delivered trip files from their physical lines."""

from __future__ import annotations

import datetime as dt
import uuid

from tripflow.plans.store import new_work_dir
from tripflow.sources.ingest import TripFileIngest
from tripflow.sources.trip_files import file_quality, parse_trip_lines

HEADER = "id_viaje;origen_viaje;destino_viaje;estado_actual;tipo_vehiculo;nombre_chofer;apellido_chofer;start_date;start_time;end_date;end_time;last_update"
REORDERED = "id_viaje;nombre_chofer;apellido_chofer;origen_viaje;destino_viaje;start_date;start_time;end_date;end_time;estado_actual;tipo_vehiculo;last_update"
T = dt.datetime(2024, 1, 7, 3, 0, 0)


def lines(spark):
    # Made-up delivered files: BOM and CRLF, reordered columns, and dirty lines.
    a = [
        "﻿" + HEADER + "\r",
        "1001;1003.0;1004;1;2;Ana;Paz;2024-01-01;08:00:00;2024-01-01;09:00:00;2024-01-02\r",
        '1002;1003;NA;;2;Bea;"Ruiz; Soto";2024-01-01;08:00:00;2024-01-01;09:00:00;2024-01-02\r',
        "#N/A;1003;1004;1;2;Ciro;Gil;2024-01-01;08:00:00;2024-01-01;09:00:00;2024-01-02\r",
        "1004;1003;1004;1;2;Dora;Luz;2024-01-\r",
        "1005;1003;1004;1;2;Eva;Mar;2024-01-01;08:00:00;2024-01-01;09:00:00;2024-01-02;extra\r",
        "1006.0;x1;1004;1;2;NULL;Sol;2024-01-01;08:00:00;2024-01-01;09:00:00;2024-01-02",
    ]
    b = ["﻿" + REORDERED + "\r", "2001;Fede;Rey;1003;1004;2024-01-01;08:00:00;2024-01-01;09:00:00;5;3;2024-01-02"]
    rows = [("a.csv", i + 1, text, T) for i, text in enumerate(a)] + [("b.csv", i + 1, text, T) for i, text in enumerate(b)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp_ntz")


def test_parse_binds_by_header_and_quarantines(spark):
    parsed = parse_trip_lines(lines(spark))
    ok = {r["id_viaje"]: r for r in parsed.accepted.collect()}
    assert sorted(ok) == [1001, 1002, 1006, 2001]
    assert ok[1001]["origen_viaje"] == 1003.0 and ok[1001]["last_update"] == "2024-01-02"
    assert ok[1002]["apellido_chofer"] == "Ruiz; Soto" and ok[1002]["destino_viaje"] is None and ok[1002]["estado_actual"] is None
    assert ok[1006]["origen_viaje"] is None and ok[1006]["nombre_chofer"] is None
    assert (ok[2001]["nombre_chofer"], ok[2001]["estado_actual"], ok[2001]["tipo_vehiculo"]) == ("Fede", 5.0, 3.0)
    bad = {r["line_no"]: r["reason"] for r in parsed.rejected.collect()}
    assert bad == {4: "bad_key", 5: "field_count", 6: "field_count"}


def test_file_quality(spark):
    got = {r["file_name"]: (r["lines"], r["accepted"], r["rejected"], r["reordered"]) for r in file_quality(lines(spark)).collect()}
    assert got == {"a.csv": (7, 3, 3, False), "b.csv": (2, 1, 0, True)}


def test_ingest_adds_each_file_once(spark):
    ingest = TripFileIngest(spark, new_work_dir(spark, f"ingest-{uuid.uuid4().hex[:6]}"))
    assert ingest.ingest(lines(spark)) == 2
    assert ingest.ingest(lines(spark)) == 0
    assert ingest.accepted().count() == 4 and ingest.rejected().count() == 3
