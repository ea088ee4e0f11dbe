"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names.  Tests run it in DuckDB and compare the result
with the Spark job, so every rule is written down twice, independently: once
as Spark DataFrame code and once here as plain SQL.  Constants are named for
what they compute.
"""

from __future__ import annotations

import math

_A = 6378137.0
_F = 1 / 298.257223563
_B = (1 - _F) * _A
_RAD = math.pi / 180.0

DATETIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
DATE_RE = r"\d{4}-\d{2}-\d{2}"


def _ts(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{DATETIME_RE}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"


def _changed(text: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, '{DATETIME_RE}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({text}, '{DATE_RE}') THEN CAST(TRY_CAST({text} AS DATE) AS TIMESTAMP) END)"
    )


def _coord(text: str) -> str:
    t = f"replace(regexp_replace({text}, '^\\s+|\\s+$', '', 'g'), ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST({t} AS DOUBLE) END)"


def _first_number(text: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({text}, '\\d+\\.?\\d*', 0), '') AS DOUBLE)"


def _round2(x: str) -> str:
    return f"(CASE WHEN isinf({x}) THEN {x} ELSE round_even({x} * 100, 0) / 100 END)"


def _vincenty_ctes(pairs: str, out: str, iterations: int = 8) -> str:
    """CTEs solving Vincenty's inverse formula for relation ``pairs`` with
    columns (o, d, lat1, lon1, lat2, lon2); the last CTE ``out`` has (o, d, km)."""
    f = repr(_F)
    parts = [
        f"{out}_0 AS (SELECT o, d, lat1, lon1, lat2, lon2, "
        f"((((lon2 - lon1 + 180) % 360) + 360) % 360 - 180) * {_RAD!r} AS L, "
        f"sin(atan((1 - {f}) * tan(lat1 * {_RAD!r}))) AS su1, cos(atan((1 - {f}) * tan(lat1 * {_RAD!r}))) AS cu1, "
        f"sin(atan((1 - {f}) * tan(lat2 * {_RAD!r}))) AS su2, cos(atan((1 - {f}) * tan(lat2 * {_RAD!r}))) AS cu2 "
        f"FROM {pairs}), "
        f"{out}_i0 AS (SELECT *, L AS lam FROM {out}_0)"
    ]

    def terms(prev: str) -> str:
        return (
            f"SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS sin_s, "
            f"su1 * su2 + cu1 * cu2 * cos(lam) AS cos_s FROM {prev}"
        )

    def more(prev: str) -> str:
        return (
            f"SELECT *, atan2(sin_s, cos_s) AS sigma, "
            f"CASE WHEN sin_s = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / sin_s END AS sin_a FROM {prev}"
        )

    def more2(prev: str) -> str:
        return (
            f"SELECT *, 1 - sin_a * sin_a AS cos2a FROM {prev}"
        )

    def more3(prev: str) -> str:
        return (
            f"SELECT *, cos_s - CASE WHEN cos2a = 0 THEN 0 ELSE 2 * su1 * su2 / cos2a END AS cos2sm, "
            f"{f} / 16 * cos2a * (4 + {f} * (4 - 3 * cos2a)) AS c FROM {prev}"
        )

    def nxt(prev: str) -> str:
        return (
            f"SELECT o, d, lat1, lon1, lat2, lon2, L, su1, cu1, su2, cu2, lam AS prev_lam, "
            f"L + (1 - c) * {f} * sin_a * (sigma + c * sin_s * (cos2sm + c * cos_s * (-1 + 2 * cos2sm * cos2sm))) AS lam "
            f"FROM {prev}"
        )

    prev = f"{out}_i0"
    for i in range(1, iterations + 2):
        parts.append(f"{out}_a{i} AS ({terms(prev)})")
        parts.append(f"{out}_b{i} AS ({more(out + '_a' + str(i))})")
        parts.append(f"{out}_c{i} AS ({more2(out + '_b' + str(i))})")
        parts.append(f"{out}_d{i} AS ({more3(out + '_c' + str(i))})")
        if i <= iterations:
            parts.append(f"{out}_i{i} AS ({nxt(out + '_d' + str(i))})")
            prev = f"{out}_i{i}"
    last = f"{out}_d{iterations + 1}"
    e2 = (_A * _A - _B * _B) / (_B * _B)
    final = (
        f"{out}_u AS (SELECT *, cos2a * {e2!r} AS usq, "
        f"abs(L + (1 - c) * {f} * sin_a * (sigma + c * sin_s * (cos2sm + c * cos_s * (-1 + 2 * cos2sm * cos2sm))) - lam) AS delta "
        f"FROM {last}), "
        f"{out}_v AS (SELECT *, 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS big_a, "
        f"usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS big_b FROM {out}_u), "
        f"{out} AS (SELECT o, d, CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL OR delta > 1e-10 THEN NULL "
        f"WHEN sin_s = 0 THEN 0.0 ELSE {_B!r} * big_a * (sigma - big_b * sin_s * (cos2sm + big_b / 4 * (cos_s * (-1 + 2 * cos2sm * cos2sm) "
        f"- big_b / 6 * cos2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * cos2sm * cos2sm)))) / 1000 END AS km FROM {out}_v)"
    )
    parts.append(final)
    return ",\n".join(parts)


POINTS_CTE = f"pts AS (SELECT id, nombre, {_coord('lat')} AS lat, {_coord('long')} AS lon FROM locations)"
RATINGS_CTE = (
    f"ratings AS (SELECT id, tipo, {_first_number('consumo_urbano')} AS urban, "
    f"{_first_number('consumo_120kmh')} AS highway FROM vehicle_types)"
)
ROUTES_CTE = (
    "route_pairs AS (SELECT CAST(a.id AS DOUBLE) AS o, CAST(b.id AS DOUBLE) AS d, a.lat AS lat1, a.lon AS lon1, "
    "b.lat AS lat2, b.lon AS lon2 FROM pts a, pts b WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL "
    "AND b.lat IS NOT NULL AND b.lon IS NOT NULL),\n" + _vincenty_ctes("route_pairs", "routes")
)


def measures_cte(source: str, name: str) -> str:
    """CTE ``name``: ``source`` rows plus start_dt, end_dt, dur, km, speed, fuel (unrounded)."""
    return f"""{name}_t AS (SELECT s.*, {_ts("start_date || ' ' || start_time")} AS start_dt,
    {_ts("end_date || ' ' || end_time")} AS end_dt FROM {source} s),
{name}_k AS (SELECT t.*, date_diff('second', start_dt, end_dt) / 3600.0 AS dur, r.km AS km,
    v.tipo AS vehicle_type, v.urban, v.highway
    FROM {name}_t t LEFT JOIN routes r ON t.origen_viaje = r.o AND t.destino_viaje = r.d
    LEFT JOIN ratings v ON t.tipo_vehiculo = CAST(v.id AS DOUBLE)),
{name}_s AS (SELECT *, CASE WHEN dur IS NULL OR km IS NULL THEN NULL WHEN dur = 0 THEN
    (CASE WHEN km > 0 THEN CAST('inf' AS DOUBLE) END) ELSE km / dur END AS speed FROM {name}_k),
{name} AS (SELECT *, CASE WHEN isnan((urban + speed * (highway - urban) / 120) / 100 * km) THEN NULL
    ELSE (urban + speed * (highway - urban) / 120) / 100 * km END AS fuel FROM {name}_s)"""


def fact_ctes(source: str, medians_from: str, name: str, extra: str = "") -> str:
    """CTEs ending in ``name``: fact rows of ``source`` with medians over ``medians_from``."""
    return f"""{name}_med AS (SELECT median(destino_viaje) AS md, median(estado_actual) AS me,
    median(tipo_vehiculo) AS mv FROM {medians_from}),
{name}_f AS (SELECT s.* REPLACE (coalesce(destino_viaje, md) AS destino_viaje, coalesce(estado_actual, me) AS estado_actual,
    coalesce(tipo_vehiculo, mv) AS tipo_vehiculo) FROM {source} s, {name}_med WHERE end_date IS NOT NULL),
{name}_st AS (SELECT f.*, st.descripcion AS state FROM {name}_f f JOIN trip_states st
    ON f.estado_actual = CAST(st.id AS DOUBLE) WHERE st.descripcion IS DISTINCT FROM 'cancelado'),
{measures_cte(name + "_st", name + "_m")},
{name} AS (SELECT m.id_viaje AS id_trip, po.nombre AS start, pd.nombre AS end_trip, m.state, m.vehicle_type,
    m.nombre_chofer || ' ' || m.apellido_chofer AS name, m.start_dt AS start_datetime,
    {_round2("m.dur")} AS duration, {_round2("m.km")} AS kilometers_traveled, {_round2("m.speed")} AS average_speed,
    {_round2("m.fuel")} AS theoretical_consumption, CAST({_changed("m.last_update")} AS DATE) AS last_update{extra}
    FROM {name}_m m LEFT JOIN pts po ON m.origen_viaje = CAST(po.id AS DOUBLE)
    LEFT JOIN pts pd ON m.destino_viaje = CAST(pd.id AS DOUBLE))"""


def _latest(source: str, name: str, key: str, order: str, cols: str) -> str:
    """CTE ``name``: one row of ``source`` per ``key``, greatest by ``order`` (nulls first)."""
    return f"""{name} AS (SELECT * EXCLUDE (rn) FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key}
    ORDER BY {order}) AS rn FROM {source}) WHERE rn = 1)"""


_RAW_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "changed_at",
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
)
_FACT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "changed_at",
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
)
FACT_COLS = (
    "id_trip, start, end_trip, state, vehicle_type, name, start_datetime, duration, kilometers_traveled, "
    "average_speed, theoretical_consumption, last_update"
)

# Fact table after the full load of trips (one row per key, over-long text rejected).
FULL_LOAD_CTES = f"""{POINTS_CTE},
{RATINGS_CTE},
{ROUTES_CTE},
raw_med AS (SELECT median(destino_viaje) AS md, median(estado_actual) AS me, median(tipo_vehiculo) AS mv FROM trips),
raw_filled AS (SELECT t.* REPLACE (coalesce(destino_viaje, md) AS destino_viaje, coalesce(estado_actual, me) AS estado_actual,
    coalesce(tipo_vehiculo, mv) AS tipo_vehiculo), {_changed("t.last_update")} AS changed_at FROM trips t, raw_med),
{_latest("raw_filled", "raw_latest", "id_viaje", _RAW_ORDER, "*")},
{fact_ctes("raw_latest", "trips", "loaded_all")},
loaded AS (SELECT * FROM loaded_all WHERE greatest(coalesce(length(start), 0), coalesce(length(end_trip), 0),
    coalesce(length(state), 0), coalesce(length(vehicle_type), 0), coalesce(length(name), 0)) <= 255)"""

# The change batch against the loaded table: mark, newer rows, kept rows B, result.
UPSERT_CTES = f"""{FULL_LOAD_CTES},
mark AS (SELECT CAST(coalesce(max(last_update), DATE '1900-01-01') AS TIMESTAMP) AS m FROM loaded),
newer AS (SELECT c.*, {_changed("c.last_update")} AS changed_at FROM trip_changes c, mark
    WHERE {_changed("c.last_update")} > mark.m),
{fact_ctes("newer", "newer", "batch_all", extra=", m.changed_at")},
{_latest("batch_all", "kept", "id_trip", _FACT_ORDER, "*")},
upserted AS (SELECT {FACT_COLS} FROM loaded WHERE id_trip NOT IN (SELECT id_trip FROM kept)
    UNION ALL SELECT {FACT_COLS} FROM kept)"""


BUILD_FACT_TRIP_SQL = f"""WITH {POINTS_CTE},
{RATINGS_CTE},
{ROUTES_CTE},
{fact_ctes("trips", "trips", "fact")}
SELECT * FROM fact"""

FULL_LOAD_SQL = f"WITH {FULL_LOAD_CTES}\nSELECT {FACT_COLS} FROM loaded"

INCREMENTAL_LOAD_SQL = f"WITH {UPSERT_CTES}\nSELECT * FROM upserted"

INSERT_NEW_KEYS_SQL = f"WITH {UPSERT_CTES}\nSELECT {FACT_COLS} FROM kept WHERE id_trip NOT IN (SELECT id_trip FROM loaded)"

UPDATE_MATCHED_KEYS_SQL = f"WITH {UPSERT_CTES}\nSELECT {FACT_COLS} FROM kept WHERE id_trip IN (SELECT id_trip FROM loaded)"

HIGH_WATER_MARK_SQL = f"WITH {FULL_LOAD_CTES}\nSELECT coalesce(max(last_update), DATE '1900-01-01') AS mark FROM loaded"

NEWER_THAN_MARK_SQL = f"""WITH {FULL_LOAD_CTES},
mark AS (SELECT CAST(coalesce(max(last_update), DATE '1900-01-01') AS TIMESTAMP) AS m FROM loaded)
SELECT c.* FROM trip_changes c, mark WHERE {_changed("c.last_update")} > mark.m"""


def _hourly(table: str) -> str:
    hour = "hour(start_datetime)"
    return f"""SELECT CAST(month(start_datetime) AS INTEGER) AS mes,
    CASE WHEN {hour} BETWEEN 7 AND 13 THEN 'MAÑANA' WHEN {hour} BETWEEN 14 AND 18 THEN 'TARDE'
         WHEN {hour} BETWEEN 19 AND 22 THEN 'NOCHE' ELSE 'OTRO' END AS turno,
    CAST({hour} AS INTEGER) AS hora, count(*) AS cantidad_viajes,
    CAST(sum(CAST(kilometers_traveled AS DECIMAL(38, 2))) AS DOUBLE) AS km_acumulados
FROM {table} WHERE state = 'completo' GROUP BY ALL"""


TRIPS_BY_HOUR_SQL = f"WITH {FULL_LOAD_CTES}\n{_hourly('loaded')}"

REPORT_AFTER_CHANGES_SQL = f"WITH {UPSERT_CTES}\n{_hourly('upserted')}"

COLUMN_MEDIANS_SQL = """SELECT median(destino_viaje) AS med_destino, median(estado_actual) AS med_estado,
    median(tipo_vehiculo) AS med_vehiculo FROM trips"""

IMPUTE_MEDIAN_SQL = """WITH m AS (SELECT median(destino_viaje) AS md, median(estado_actual) AS me, median(tipo_vehiculo) AS mv FROM trips)
SELECT id_viaje, coalesce(destino_viaje, md) AS destino_viaje, coalesce(estado_actual, me) AS estado_actual,
    coalesce(tipo_vehiculo, mv) AS tipo_vehiculo FROM trips, m"""

DROP_MISSING_END_SQL = "SELECT * FROM trips WHERE end_date IS NOT NULL"

JOIN_STATE_SQL = """SELECT t.id_viaje, t.estado_actual, s.descripcion AS state
FROM trips t JOIN trip_states s ON t.estado_actual = CAST(s.id AS DOUBLE)"""

TRIP_LOCATIONS_SQL = f"""WITH {POINTS_CTE}
SELECT t.id_viaje, o.nombre AS start, d.nombre AS end_trip, o.lat AS lat_origen, o.lon AS long_origen,
    d.lat AS lat_destino, d.lon AS long_destino
FROM trips t LEFT JOIN pts o ON t.origen_viaje = CAST(o.id AS DOUBLE) LEFT JOIN pts d ON t.destino_viaje = CAST(d.id AS DOUBLE)"""

JOIN_VEHICLE_TYPE_SQL = f"""WITH {RATINGS_CTE}
SELECT t.id_viaje, r.tipo AS vehicle_type, r.urban AS urban_l_per_100km, r.highway AS highway_l_per_100km
FROM trips t LEFT JOIN ratings r ON t.tipo_vehiculo = CAST(r.id AS DOUBLE)"""

NOT_CANCELLED_SQL = """SELECT t.id_viaje, s.descripcion AS state
FROM trips t LEFT JOIN trip_states s ON t.estado_actual = CAST(s.id AS DOUBLE)
WHERE s.descripcion IS DISTINCT FROM 'cancelado'"""

COMPLETED_ONLY_SQL = """SELECT t.id_viaje, t.start_date, t.start_time
FROM trips t JOIN trip_states s ON t.estado_actual = CAST(s.id AS DOUBLE) WHERE s.descripcion = 'completo'"""

TRIP_TIMES_SQL = f"""SELECT id_viaje, start_dt AS start_datetime, end_dt AS end_datetime,
    date_diff('second', start_dt, end_dt) / 3600.0 AS duration_hours
FROM (SELECT id_viaje, {_ts("start_date || ' ' || start_time")} AS start_dt, {_ts("end_date || ' ' || end_time")} AS end_dt FROM trips)"""

LOCATION_POINTS_SQL = f"WITH {POINTS_CTE}\nSELECT id, nombre, lat, lon FROM pts"

ROUTE_DISTANCES_SQL = f"""WITH {POINTS_CTE},
{ROUTES_CTE}
SELECT CAST(o AS BIGINT) AS origin_id, CAST(d AS BIGINT) AS destination_id, km FROM routes"""

VEHICLE_FUEL_RATINGS_SQL = f"""WITH {RATINGS_CTE}
SELECT id, tipo, urban AS urban_l_per_100km, highway AS highway_l_per_100km FROM ratings"""

TRIP_MEASURES_SQL = f"""WITH {POINTS_CTE},
{RATINGS_CTE},
{ROUTES_CTE},
{measures_cte("trips", "meas")}
SELECT id_viaje, dur AS duration_hours, km, speed AS average_speed, fuel AS theoretical_consumption FROM meas"""

DRIVER_FULL_NAME_SQL = "SELECT id_viaje, nombre_chofer || ' ' || apellido_chofer AS name FROM trips"

CHANGE_DATES_SQL = f"""SELECT id_viaje, {_changed("last_update")} AS changed_at,
    CAST({_changed("last_update")} AS DATE) AS change_date FROM trip_changes"""

START_CALENDAR_PARTS_SQL = f"""SELECT id_viaje, CAST(month(s) AS INTEGER) AS mes, CAST(hour(s) AS INTEGER) AS hora,
    CASE WHEN hour(s) BETWEEN 7 AND 13 THEN 'MAÑANA' WHEN hour(s) BETWEEN 14 AND 18 THEN 'TARDE'
         WHEN hour(s) BETWEEN 19 AND 22 THEN 'NOCHE' ELSE 'OTRO' END AS turno
FROM (SELECT id_viaje, {_ts("start_date || ' ' || start_time")} AS s FROM trips)"""

FACT_CONSTRAINT_VIOLATIONS_SQL = f"""WITH {POINTS_CTE},
{RATINGS_CTE},
{ROUTES_CTE},
{fact_ctes("trips", "trips", "fact")},
per_key AS (SELECT id_trip, count(*) AS n, max(length(start)) AS l1, max(length(end_trip)) AS l2,
    max(length(state)) AS l3, max(length(vehicle_type)) AS l4, max(length(name)) AS l5 FROM fact GROUP BY id_trip)
SELECT id_trip, 'null_key' AS rule, CAST(NULL AS BIGINT) AS detail FROM per_key WHERE id_trip IS NULL
UNION ALL SELECT id_trip, 'repeated_key', n FROM per_key WHERE id_trip IS NOT NULL AND n > 1
UNION ALL SELECT id_trip, 'too_long_start', l1 FROM per_key WHERE l1 > 255
UNION ALL SELECT id_trip, 'too_long_end_trip', l2 FROM per_key WHERE l2 > 255
UNION ALL SELECT id_trip, 'too_long_state', l3 FROM per_key WHERE l3 > 255
UNION ALL SELECT id_trip, 'too_long_vehicle_type', l4 FROM per_key WHERE l4 > 255
UNION ALL SELECT id_trip, 'too_long_name', l5 FROM per_key WHERE l5 > 255"""


def _exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38, 2))) AS DOUBLE)"


def _finite(x: str) -> str:
    return f"(CASE WHEN {x} IS NOT NULL AND NOT isinf({x}) AND NOT isnan({x}) THEN {x} END)"


_SHIFT = """CASE WHEN hour(start_datetime) BETWEEN 7 AND 13 THEN 'MAÑANA' WHEN hour(start_datetime) BETWEEN 14 AND 18 THEN 'TARDE'
         WHEN hour(start_datetime) BETWEEN 19 AND 22 THEN 'NOCHE' ELSE 'OTRO' END"""

ROUTE_SUMMARY_SQL = f"""WITH {UPSERT_CTES}
SELECT start, end_trip, count(*) AS trips, {_exact_sum("kilometers_traveled")} AS km_total,
    {_exact_sum("duration")} AS hours_total FROM upserted GROUP BY start, end_trip"""

DRIVER_SUMMARY_SQL = f"""WITH {UPSERT_CTES}
SELECT name, count(*) AS trips, {_exact_sum("kilometers_traveled")} AS km_total, {_exact_sum("duration")} AS hours_total,
    {_exact_sum(_finite("theoretical_consumption"))} AS litres_total,
    count(*) FILTER (WHERE isinf(theoretical_consumption)) AS infinite_fuel FROM upserted GROUP BY name"""

VEHICLE_FUEL_SUMMARY_SQL = f"""WITH {UPSERT_CTES},
v AS (SELECT vehicle_type, count(*) AS trips,
    {_exact_sum("CASE WHEN " + _finite("theoretical_consumption") + " IS NOT NULL THEN kilometers_traveled END")} AS km_total,
    {_exact_sum(_finite("theoretical_consumption"))} AS litres_total FROM upserted GROUP BY vehicle_type)
SELECT *, CASE WHEN km_total IS NOT NULL AND km_total <> 0 THEN litres_total / km_total * 100 END AS l_per_100km FROM v"""

SHIFT_SUMMARY_SQL = f"""WITH {UPSERT_CTES}
SELECT {_SHIFT} AS turno, count(*) AS trips, {_exact_sum("kilometers_traveled")} AS km_total, avg(duration) AS mean_duration
FROM upserted WHERE state = 'completo' GROUP BY 1"""

WEEKDAY_HOUR_MATRIX_SQL = f"""WITH {UPSERT_CTES}
SELECT CAST(isodow(start_datetime) AS INTEGER) AS weekday, CAST(hour(start_datetime) AS INTEGER) AS hora, count(*) AS trips
FROM upserted WHERE state = 'completo' AND start_datetime IS NOT NULL GROUP BY 1, 2"""

DRIVER_TOP_KM_MONTHLY_SQL = f"""WITH {UPSERT_CTES},
per AS (SELECT strftime(start_datetime, '%Y-%m') AS month, name, coalesce({_exact_sum("kilometers_traveled")}, 0) AS km
    FROM upserted WHERE name IS NOT NULL AND start_datetime IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY km DESC) AS INTEGER) AS rank FROM per)
SELECT month, name, km, rank FROM ranked WHERE rank <= 3"""

DRIVER_DAILY_HOURS_SQL = f"""WITH {UPSERT_CTES},
per AS (SELECT name, CAST(start_datetime AS DATE) AS day, count(*) AS trips,
    coalesce({_exact_sum("CASE WHEN duration > 0 THEN duration END")}, 0) AS hours
    FROM upserted WHERE name IS NOT NULL AND start_datetime IS NOT NULL GROUP BY 1, 2)
SELECT name, day, trips, hours, hours > 12 AS over_12h FROM per"""

DISTANCE_BANDS_SQL = f"""WITH {UPSERT_CTES}
SELECT CASE WHEN kilometers_traveled IS NULL THEN 'unknown' WHEN kilometers_traveled < 5 THEN '0-5'
    WHEN kilometers_traveled < 20 THEN '5-20' WHEN kilometers_traveled < 50 THEN '20-50'
    WHEN kilometers_traveled < 200 THEN '50-200' ELSE '200+' END AS band,
    count(*) AS trips, {_exact_sum(_finite("theoretical_consumption"))} AS litres_total FROM upserted GROUP BY 1"""

ROUTE_VEHICLE_FUEL_SQL = f"""WITH {UPSERT_CTES}
SELECT start, end_trip, vehicle_type, count(*) AS trips, avg(theoretical_consumption) AS mean_litres,
    avg(kilometers_traveled) AS mean_km FROM upserted WHERE {_finite("theoretical_consumption")} IS NOT NULL
GROUP BY start, end_trip, vehicle_type"""

TRIP_ANOMALIES_SQL = f"""WITH {FULL_LOAD_CTES},
f AS (SELECT id_trip, coalesce(duration < 0, false) AS negative_duration, coalesce(duration = 0, false) AS zero_duration,
    coalesce(average_speed > 150 OR isinf(average_speed), false) AS overspeed,
    start IS NULL OR end_trip IS NULL AS unknown_place, vehicle_type IS NULL AS unknown_vehicle,
    duration IS NULL AS missing_time FROM loaded)
SELECT * FROM f WHERE negative_duration OR zero_duration OR overspeed OR unknown_place OR unknown_vehicle OR missing_time"""

DRIVER_OVERLAPS_SQL = f"""WITH {FULL_LOAD_CTES},
iv AS (SELECT name, id_trip, epoch(start_datetime) AS s, epoch(start_datetime) + duration * 3600 AS e
    FROM loaded WHERE name IS NOT NULL AND start_datetime IS NOT NULL AND duration > 0)
SELECT a.name, a.id_trip AS id_a, b.id_trip AS id_b, (least(a.e, b.e) - greatest(a.s, b.s)) / 3600 AS overlap_hours
FROM iv a JOIN iv b ON a.name = b.name AND a.id_trip < b.id_trip AND a.s < b.e AND b.s < a.e
WHERE least(a.e, b.e) - greatest(a.s, b.s) > 0"""

_LATEST_ALL = f"""both_exports AS (SELECT *, {_changed("last_update")} AS changed_at FROM trips
    UNION ALL SELECT *, {_changed("last_update")} AS changed_at FROM trip_changes),
{_latest("both_exports", "latest_rows", "id_viaje", _RAW_ORDER, "*")}"""

DEPOT_DEPARTURES_SQL = """WITH pairs AS (SELECT DISTINCT origen_viaje, id_viaje FROM trips),
per AS (SELECT origen_viaje, count(*) AS trips FROM pairs GROUP BY origen_viaje)
SELECT p.origen_viaje, l.nombre AS location_name, p.trips, p.trips / (SELECT count(*) FROM pairs) AS share
FROM per p LEFT JOIN locations l ON p.origen_viaje = CAST(l.id AS DOUBLE)"""

MONTHLY_STATE_MIX_SQL = f"""WITH {_LATEST_ALL}
SELECT substr(start_date, 1, 7) AS month, s.descripcion AS state, count(*) AS trips
FROM latest_rows r LEFT JOIN trip_states s ON r.estado_actual = CAST(s.id AS DOUBLE) GROUP BY 1, 2"""

CANCELLATION_RATE_BY_ORIGIN_SQL = f"""WITH {_LATEST_ALL},
per AS (SELECT origen_viaje, count(*) AS trips, count(*) FILTER (WHERE s.descripcion = 'cancelado') AS cancelled
    FROM latest_rows r LEFT JOIN trip_states s ON r.estado_actual = CAST(s.id AS DOUBLE) GROUP BY origen_viaje)
SELECT p.origen_viaje, l.nombre AS location_name, p.trips, p.cancelled, p.cancelled / p.trips AS rate
FROM per p LEFT JOIN locations l ON p.origen_viaje = CAST(l.id AS DOUBLE)"""

ORPHAN_REFERENCES_SQL = """WITH refs AS (
    SELECT 'trips' AS table_name, 'origen_viaje' AS column_name, origen_viaje AS value, 'l' AS dim FROM trips
    UNION ALL SELECT 'trips', 'destino_viaje', destino_viaje, 'l' FROM trips
    UNION ALL SELECT 'trips', 'estado_actual', estado_actual, 's' FROM trips
    UNION ALL SELECT 'trips', 'tipo_vehiculo', tipo_vehiculo, 'v' FROM trips
    UNION ALL SELECT 'trip_changes', 'origen_viaje', origen_viaje, 'l' FROM trip_changes
    UNION ALL SELECT 'trip_changes', 'destino_viaje', destino_viaje, 'l' FROM trip_changes
    UNION ALL SELECT 'trip_changes', 'estado_actual', estado_actual, 's' FROM trip_changes
    UNION ALL SELECT 'trip_changes', 'tipo_vehiculo', tipo_vehiculo, 'v' FROM trip_changes),
ids AS (SELECT 'l' AS dim, CAST(id AS DOUBLE) AS value FROM locations
    UNION SELECT 's', CAST(id AS DOUBLE) FROM trip_states UNION SELECT 'v', CAST(id AS DOUBLE) FROM vehicle_types)
SELECT table_name, column_name, value, count(*) AS rows FROM refs r
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids i WHERE i.dim = r.dim AND i.value = r.value)
GROUP BY 1, 2, 3"""

DUPLICATE_ROWS_REPORT_SQL = """SELECT id_viaje, last_update, count(*) AS copies FROM trips
GROUP BY id_viaje, origen_viaje, destino_viaje, estado_actual, tipo_vehiculo, nombre_chofer, apellido_chofer,
    start_date, start_time, end_date, end_time, last_update HAVING count(*) > 1"""

VERSION_CONFLICTS_SQL = f"""WITH c AS (SELECT *, {_changed("last_update")} AS changed_at FROM trip_changes),
per AS (SELECT id_viaje, count(*) AS rows, max(changed_at) AS latest FROM c GROUP BY id_viaje HAVING count(*) > 1),
d AS (SELECT DISTINCT * FROM c),
v AS (SELECT id_viaje, count(*) AS versions FROM d GROUP BY id_viaje),
t AS (SELECT d.id_viaje, count(*) AS at_latest FROM d JOIN per p ON d.id_viaje = p.id_viaje
    WHERE d.changed_at IS NOT DISTINCT FROM p.latest GROUP BY d.id_viaje)
SELECT p.id_viaje, p.rows, v.versions, coalesce(t.at_latest, 0) >= 2 AS tied_latest
FROM per p JOIN v ON p.id_viaje = v.id_viaje LEFT JOIN t ON p.id_viaje = t.id_viaje"""

DIMENSION_ISSUES_SQL = f"""WITH {POINTS_CTE},
{RATINGS_CTE}
SELECT DISTINCT * FROM (
    SELECT 'trip_states' AS table_name, id, 'repeated_id' AS issue FROM trip_states GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'locations', id, 'repeated_id' FROM locations GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'vehicle_types', id, 'repeated_id' FROM vehicle_types GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'locations', id, 'shared_name' FROM locations WHERE nombre IN
        (SELECT nombre FROM locations GROUP BY nombre HAVING count(DISTINCT id) > 1)
    UNION ALL SELECT 'locations', id, 'bad_lat' FROM pts WHERE lat IS NULL
    UNION ALL SELECT 'locations', id, 'bad_lon' FROM pts WHERE lon IS NULL
    UNION ALL SELECT 'vehicle_types', id, 'no_urban_rating' FROM ratings WHERE urban IS NULL
    UNION ALL SELECT 'vehicle_types', id, 'no_highway_rating' FROM ratings WHERE highway IS NULL
    UNION ALL SELECT 'trip_states', id, 'padded_label' FROM trip_states WHERE descripcion <> regexp_replace(descripcion, '^\\s+|\\s+$', '', 'g')
    UNION ALL SELECT 'vehicle_types', id, 'padded_label' FROM vehicle_types WHERE tipo <> regexp_replace(tipo, '^\\s+|\\s+$', '', 'g')
    UNION ALL SELECT 'locations', id, 'padded_label' FROM locations WHERE nombre <> regexp_replace(nombre, '^\\s+|\\s+$', '', 'g'))"""

DROPPED_TRIPS_AUDIT_SQL = """WITH m AS (SELECT median(destino_viaje) AS md, median(estado_actual) AS me, median(tipo_vehiculo) AS mv FROM trips),
f AS (SELECT t.id_viaje, t.end_date, coalesce(t.estado_actual, me) AS estado_actual FROM trips t, m)
SELECT f.id_viaje, CASE WHEN f.end_date IS NULL THEN 'no_end' WHEN s.id IS NULL THEN 'unknown_state'
    WHEN s.descripcion = 'cancelado' THEN 'cancelled' END AS reason
FROM f LEFT JOIN trip_states s ON f.estado_actual = CAST(s.id AS DOUBLE)
WHERE f.end_date IS NULL OR s.id IS NULL OR s.descripcion = 'cancelado'"""

LATE_ROWS_SQL = f"""WITH {FULL_LOAD_CTES},
mark AS (SELECT CAST(coalesce(max(last_update), DATE '1900-01-01') AS TIMESTAMP) AS m FROM loaded)
SELECT c.id_viaje, {_changed("c.last_update")} AS changed_at, c.id_viaje IN (SELECT id_trip FROM loaded) AS known
FROM trip_changes c, mark WHERE {_changed("c.last_update")} IS NULL OR {_changed("c.last_update")} <= mark.m"""

STATE_TRANSITIONS_SQL = f"""WITH {UPSERT_CTES}
SELECT l.state AS old_state, k.state AS new_state, count(*) AS trips
FROM loaded l JOIN kept k ON l.id_trip = k.id_trip GROUP BY 1, 2"""

TABLE_SHAPE_SQL = """SELECT 'trips' AS table_name, count(*) AS rows, 12 AS columns FROM trips
UNION ALL SELECT 'trip_changes', count(*), 12 FROM trip_changes
UNION ALL SELECT 'trip_file_lines', count(*), 4 FROM trip_file_lines
UNION ALL SELECT 'trip_states', count(*), 2 FROM trip_states
UNION ALL SELECT 'locations', count(*), 4 FROM locations
UNION ALL SELECT 'vehicle_types', count(*), 4 FROM vehicle_types"""

DUPLICATE_KEY_COUNT_SQL = """SELECT 'trips' AS table_name, count(*) AS rows, count(*) - count(DISTINCT coalesce(CAST(id_viaje AS VARCHAR), '<null>')) AS duplicates FROM trips
UNION ALL SELECT 'trip_changes', count(*), count(*) - count(DISTINCT coalesce(CAST(id_viaje AS VARCHAR), '<null>')) FROM trip_changes"""

PREVIEW_SQL = """SELECT * FROM trips ORDER BY id_viaje NULLS FIRST, last_update NULLS FIRST, origen_viaje NULLS FIRST,
    destino_viaje NULLS FIRST, estado_actual NULLS FIRST, tipo_vehiculo NULLS FIRST, nombre_chofer NULLS FIRST,
    apellido_chofer NULLS FIRST, start_date NULLS FIRST, start_time NULLS FIRST, end_date NULLS FIRST, end_time NULLS FIRST
LIMIT 5"""

_CLEANED = """m AS (SELECT median(destino_viaje) AS md, median(estado_actual) AS me, median(tipo_vehiculo) AS mv FROM trips),
cleaned AS (SELECT t.* REPLACE (coalesce(destino_viaje, md) AS destino_viaje, coalesce(estado_actual, me) AS estado_actual,
    coalesce(tipo_vehiculo, mv) AS tipo_vehiculo) FROM trips t, m WHERE end_date IS NOT NULL)"""


def _describe(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return (
        f"SELECT '{col}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, "
        f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM cleaned"
    )


DESCRIBE_NUMERIC_SQL = f"""WITH {_CLEANED}
{" UNION ALL ".join(_describe(c) for c in ["id_viaje", "origen_viaje", "destino_viaje", "estado_actual", "tipo_vehiculo"])}"""


def _null_counts(stage: str, table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {table}" for c in cols
    )


_TRIP_COLS = [
    "id_viaje", "origen_viaje", "destino_viaje", "estado_actual", "tipo_vehiculo", "nombre_chofer",
    "apellido_chofer", "start_date", "start_time", "end_date", "end_time", "last_update",
]

NULL_COUNTS_SQL = f"""WITH {_CLEANED}
{_null_counts("raw", "trips", _TRIP_COLS)} UNION ALL {_null_counts("cleaned", "cleaned", _TRIP_COLS)}
UNION ALL {_null_counts("locations", "locations", ["id", "nombre", "lat", "long"])}"""


def _fixed_bins(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, b.bin, r.lo + b.bin * r.w AS bin_lo,
    CASE WHEN b.bin = 9 THEN r.hi ELSE r.lo + (b.bin + 1) * r.w END AS bin_hi,
    (SELECT count(*) FROM cleaned c WHERE c.{col} IS NOT NULL AND c.{col} >= r.lo + b.bin * r.w
        AND (c.{col} < r.lo + (b.bin + 1) * r.w OR (b.bin = 9 AND c.{col} <= r.hi))) AS count
FROM (SELECT lo, hi, (hi - lo) / 10 AS w FROM (SELECT CASE WHEN min({col}) = max({col}) THEN min({col}) - 0.5 ELSE min({col}) END AS lo,
    CASE WHEN min({col}) = max({col}) THEN max({col}) + 0.5 ELSE max({col}) END AS hi FROM cleaned) WHERE lo IS NOT NULL) r,
    (SELECT CAST(range AS INTEGER) AS bin FROM range(10)) b"""


HISTOGRAM_FIXED_SQL = f"""WITH {_CLEANED}
{" UNION ALL ".join(_fixed_bins(c) for c in ["origen_viaje", "destino_viaje", "estado_actual", "tipo_vehiculo"])}"""

BATCH_OUTCOMES_SQL = f"""WITH {UPSERT_CTES},
c AS (SELECT t.*, {_changed("t.last_update")} AS changed_at FROM trip_changes t),
is_late AS (SELECT c.*, c.changed_at IS NULL OR c.changed_at <= mark.m AS late FROM c, mark),
filled AS (SELECT l.*, coalesce(l.estado_actual, me) AS state_id FROM is_late l, batch_all_med WHERE NOT l.late),
labelled AS (SELECT f.*, s.id AS sid, s.descripcion AS label FROM filled f LEFT JOIN trip_states s ON f.state_id = CAST(s.id AS DOUBLE)),
counts AS (
    SELECT 'late' AS outcome, (SELECT count(*) FROM is_late WHERE late) AS rows
    UNION ALL SELECT 'no_end', count(*) FROM labelled WHERE end_date IS NULL
    UNION ALL SELECT 'unknown_state', count(*) FROM labelled WHERE end_date IS NOT NULL AND sid IS NULL
    UNION ALL SELECT 'cancelled', count(*) FROM labelled WHERE end_date IS NOT NULL AND label = 'cancelado'
    UNION ALL SELECT 'superseded', (SELECT count(*) FROM batch_all) - (SELECT count(*) FROM kept)
    UNION ALL SELECT 'inserted', count(*) FROM kept WHERE id_trip NOT IN (SELECT id_trip FROM loaded)
    UNION ALL SELECT 'updated', count(*) FROM kept WHERE id_trip IN (SELECT id_trip FROM loaded))
SELECT outcome, rows FROM counts WHERE rows > 0"""


def _auto_bins(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, CAST(g.b AS INTEGER) AS bin, p.lo + g.b * p.w AS bin_lo,
    CASE WHEN g.b = p.k - 1 THEN p.hi ELSE p.lo + (g.b + 1) * p.w END AS bin_hi,
    coalesce((SELECT n FROM {col}_counts c WHERE c.b = g.b), 0) AS count
FROM {col}_plan2 p, LATERAL (SELECT range AS b FROM range(p.k)) g"""


def _auto_plan(col: str) -> str:
    return f"""{col}_stats AS (SELECT count({col}) AS n, min({col}) AS mn, max({col}) AS mx,
    quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.75) AS q3 FROM trips),
{col}_plan AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
    CAST(CASE WHEN mn = mx THEN 1 ELSE greatest(1, ceil((mx - mn) / CASE WHEN 2 * (q3 - q1) * pow(n, -1.0 / 3) > 0
        THEN least(2 * (q3 - q1) * pow(n, -1.0 / 3), (mx - mn) / (log2(n) + 1)) ELSE (mx - mn) / (log2(n) + 1) END)) END AS BIGINT) AS k
    FROM {col}_stats WHERE n > 0),
{col}_plan2 AS (SELECT lo, hi, k, (hi - lo) / k AS w FROM {col}_plan),
{col}_bucketed AS (SELECT CAST(least(greatest(floor((t.{col} - p.lo) / p.w), 0), p.k - 1) AS BIGINT) AS g0, t.{col} AS x, p.lo, p.w, p.k
    FROM trips t, {col}_plan2 p WHERE t.{col} IS NOT NULL),
{col}_counts AS (SELECT CASE WHEN g0 > 0 AND x < lo + g0 * w THEN g0 - 1
    WHEN g0 < k - 1 AND x >= lo + (g0 + 1) * w THEN g0 + 1 ELSE g0 END AS b, count(*) AS n FROM {col}_bucketed GROUP BY 1)"""


_AUTO_COLUMNS = ["destino_viaje", "estado_actual", "tipo_vehiculo"]

HISTOGRAM_AUTO_SQL = (
    "WITH " + ",\n".join(_auto_plan(c) for c in _AUTO_COLUMNS) + "\n" + " UNION ALL ".join(_auto_bins(c) for c in _AUTO_COLUMNS)
)
