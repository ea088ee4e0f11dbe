"""Reference SQL (DuckDB dialect) of the reload, comparison, fleet and driver jobs; see ``expected_sql``."""

from __future__ import annotations

from tripflow.jobs.expected_sql import (
    FACT_COLS,
    POINTS_CTE,
    RATINGS_CTE,
    ROUTES_CTE,
    UPSERT_CTES,
    _RAW_ORDER,
    _changed,
    _latest,
    _round2,
    _ts,
    fact_ctes,
)


def load_ctes(table: str, name: str, extra: str = "") -> str:
    """CTEs ending in ``name``: what a full load of ``table`` stores, with ``extra`` columns of the measured rows."""
    return f"""{name}_rm AS (SELECT median(destino_viaje) AS md, median(estado_actual) AS me, median(tipo_vehiculo) AS mv FROM {table}),
{name}_rf AS (SELECT t.* REPLACE (coalesce(destino_viaje, md) AS destino_viaje, coalesce(estado_actual, me) AS estado_actual,
    coalesce(tipo_vehiculo, mv) AS tipo_vehiculo), {_changed("t.last_update")} AS changed_at FROM {table} t, {name}_rm),
{_latest(f"{name}_rf", f"{name}_rl", "id_viaje", _RAW_ORDER, "*")},
{fact_ctes(f"{name}_rl", table, f"{name}_all", extra)},
{name} AS (SELECT * FROM {name}_all WHERE greatest(coalesce(length(start), 0), coalesce(length(end_trip), 0),
    coalesce(length(state), 0), coalesce(length(vehicle_type), 0), coalesce(length(name), 0)) <= 255)"""


_DIMENSIONS = f"{POINTS_CTE},\n{RATINGS_CTE},\n{ROUTES_CTE}"
_EXPORTS = "exports AS (SELECT * FROM trips UNION ALL SELECT * FROM trip_changes)"
_PLACED = f"""WITH {_DIMENSIONS},
{load_ctes("trips", "placed", ", m.origen_viaje, m.destino_viaje, m.km, m.end_dt AS end_datetime, m.speed, m.tipo_vehiculo")}"""

FULL_RELOAD_SQL = f"WITH {_DIMENSIONS},\n{_EXPORTS},\n{load_ctes('exports', 'reloaded')}\nSELECT {FACT_COLS} FROM reloaded"

_UNEQUAL = " + ".join(f"CAST(s.{c} IS DISTINCT FROM r.{c} AS INTEGER)" for c in FACT_COLS.split(", ")[1:])
LOAD_DRIFT_SQL = f"""WITH {UPSERT_CTES},
{_EXPORTS},
{load_ctes("exports", "reloaded")},
compared AS (SELECT coalesce(s.id_trip, r.id_trip) AS id_trip, CASE WHEN s.id_trip IS NULL THEN 'missing'
    WHEN r.id_trip IS NULL THEN 'surplus' ELSE 'different' END AS outcome, {_UNEQUAL} AS unequal
    FROM upserted s FULL JOIN reloaded r ON s.id_trip = r.id_trip)
SELECT id_trip, outcome, CASE WHEN outcome = 'different' THEN unequal END AS unequal_columns FROM compared
WHERE outcome <> 'different' OR unequal > 0"""

FUEL_RESTATEMENT_SQL = f"""{_PLACED},
comma AS (SELECT id, replace(nullif(regexp_extract(consumo_urbano, '[0-9]+[.,]?[0-9]*'), ''), ',', '.')::DOUBLE AS u,
    replace(nullif(regexp_extract(consumo_120kmh, '[0-9]+[.,]?[0-9]*'), ''), ',', '.')::DOUBLE AS h FROM vehicle_types),
litres AS (SELECT p.*, (u + speed * (h - u) / 120) / 100 * km AS again FROM placed p LEFT JOIN comma c ON p.tipo_vehiculo = CAST(c.id AS DOUBLE))
SELECT id_trip, vehicle_type, theoretical_consumption,
    CASE WHEN isnan(again) THEN NULL ELSE {_round2("again")} END AS restated_consumption FROM litres"""

STRICT_LOAD_SQL = f"""{_PLACED},
checked AS (SELECT r.*, {_ts("start_date || ' ' || start_time")} AS s, {_ts("end_date || ' ' || end_time")} AS e
    FROM placed_rl r JOIN trip_states st ON r.estado_actual = CAST(st.id AS DOUBLE) WHERE end_date IS NOT NULL),
found AS (SELECT c.*, o.id AS o_id, d.id AS d_id, v.id AS v_id, v.urban, v.highway,
    o.lat + o.lon AS o_at, d.lat + d.lon AS d_at
    FROM checked c LEFT JOIN pts o ON origen_viaje = CAST(o.id AS DOUBLE) LEFT JOIN pts d ON destino_viaje = CAST(d.id AS DOUBLE)
    LEFT JOIN ratings v ON tipo_vehiculo = CAST(v.id AS DOUBLE))
SELECT id_viaje, 'unknown_place' AS problem FROM found WHERE o_id IS NULL OR d_id IS NULL
UNION ALL SELECT id_viaje, 'no_coordinates' FROM found WHERE (o_id IS NOT NULL AND o_at IS NULL) OR (d_id IS NOT NULL AND d_at IS NULL)
UNION ALL SELECT id_viaje, 'unknown_vehicle' FROM found WHERE v_id IS NULL
UNION ALL SELECT id_viaje, 'no_rating' FROM found WHERE v_id IS NOT NULL AND (urban IS NULL OR highway IS NULL)
UNION ALL SELECT id_viaje, 'bad_time' FROM found WHERE s IS NULL OR e IS NULL
UNION ALL SELECT id_viaje, 'bad_update' FROM found WHERE changed_at IS NULL"""

SLOW_TRIPS_SQL = f"""WITH {UPSERT_CTES},
timed AS (SELECT *, round(duration * 100) * 4 AS quarters FROM upserted
    WHERE duration > 0 AND start IS NOT NULL AND end_trip IS NOT NULL),
usual AS (SELECT start, end_trip, quantile_cont(quarters, 0.25) AS q1, quantile_cont(quarters, 0.5) AS q2,
    quantile_cont(quarters, 0.75) AS q3 FROM timed GROUP BY ALL)
SELECT id_trip, start, end_trip, duration, q2 / 400 AS route_median, (q3 + 1.5 * (q3 - q1)) / 400 AS limit_hours
FROM timed JOIN usual USING (start, end_trip) WHERE quarters > q3 + 1.5 * (q3 - q1)"""

# Every moment at which a day's level can be highest is its midnight or a start.
FLEET_PEAK_SQL = f"""WITH {UPSERT_CTES},
away AS (SELECT coalesce(vehicle_type, '?') AS kind, vehicle_type, CAST(start_datetime AS DATE) AS day, epoch(start_datetime)::BIGINT AS s,
    epoch(start_datetime)::BIGINT + CAST(round(duration * 100) AS BIGINT) * 36 AS e
    FROM upserted WHERE start_datetime IS NOT NULL AND duration > 0),
days AS (SELECT day, kind, any_value(vehicle_type) AS vehicle_type, count(*) AS started FROM away GROUP BY day, kind),
moments AS (SELECT DISTINCT day, kind, s AS at FROM away UNION SELECT day, kind, epoch(day)::BIGINT FROM days),
levels AS (SELECT m.day, m.kind, m.at, count(*) AS level FROM moments m JOIN away a ON a.kind = m.kind AND a.s <= m.at AND a.e > m.at GROUP BY ALL)
SELECT d.day, d.vehicle_type, d.started, max(l.level) AS peak FROM days d JOIN levels l USING (day, kind) GROUP BY ALL"""

DRIVER_EMPTY_KM_SQL = f"""{_PLACED},
named AS (SELECT *, lead(origen_viaje) OVER w AS next_origin, lead(id_trip) OVER w IS NOT NULL AS moves FROM placed
    WHERE name IS NOT NULL AND start_datetime IS NOT NULL WINDOW w AS (PARTITION BY name ORDER BY start_datetime, id_trip)),
moved AS (SELECT n.*, r.km AS empty FROM named n LEFT JOIN routes r ON n.moves AND n.destino_viaje = r.o AND n.next_origin = r.d),
sums AS (SELECT name, count(*) AS trips, sum(coalesce(km, 0)) AS loaded_km, sum(coalesce(empty, 0)) AS empty_km,
    count(*) FILTER (WHERE moves AND empty IS NULL) AS unknown_moves FROM moved GROUP BY name)
SELECT *, CASE WHEN loaded_km + empty_km > 0 THEN empty_km / (loaded_km + empty_km) END AS empty_share FROM sums"""

DEPOT_MORNING_STOCK_SQL = f"""{_PLACED},
ends AS (SELECT origen_viaje AS place, vehicle_type, start_datetime AS moment, 1 AS change FROM placed WHERE end_datetime > start_datetime
    UNION ALL SELECT destino_viaje, vehicle_type, end_datetime, -1 FROM placed WHERE end_datetime > start_datetime),
levels AS (SELECT CAST(moment AS DATE) AS day, l.id AS place_id, vehicle_type, change,
    sum(change) OVER (PARTITION BY CAST(moment AS DATE), l.id, vehicle_type ORDER BY moment) AS level
    FROM ends JOIN locations l ON place = CAST(l.id AS DOUBLE)),
days AS (SELECT day, place_id, vehicle_type, count(*) FILTER (WHERE change = 1) AS departures,
    count(*) FILTER (WHERE change = -1) AS arrivals, CAST(greatest(0, max(level)) AS BIGINT) AS ready FROM levels GROUP BY ALL)
SELECT *, ready + arrivals - departures AS left_over FROM days"""

TRIP_HISTORY_SQL = f"""WITH {_EXPORTS},
stamped AS (SELECT *, {_changed("last_update")} AS changed_at FROM exports),
{_latest("(SELECT * FROM stamped WHERE changed_at IS NOT NULL)", "kept", "id_viaje, changed_at", _RAW_ORDER, "*")}
SELECT k.id_viaje, CAST(row_number() OVER w AS INTEGER) AS version, s.descripcion AS state, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to, date_diff('second', changed_at, lead(changed_at) OVER w) / 3600.0 AS hours
FROM kept k LEFT JOIN trip_states s ON k.estado_actual = CAST(s.id AS DOUBLE)
WINDOW w AS (PARTITION BY k.id_viaje ORDER BY changed_at)"""
