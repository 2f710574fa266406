"""DuckDB SQL stating what several jobs return, over the stored tables
registered as views under their names. Tests compare the Spark jobs with it.

The SQL places points by counting ray crossings edge by edge with ``unnest``,
an independent formulation of the even-odd rule used by the Spark join.
"""

# A plain decimal after trimming outer spaces; DuckDB's regexp_full_match anchors both ends.
_MEASURE = ("CASE WHEN regexp_full_match(trim(k), '-?[0-9]+(\\.[0-9]+)?') "
            "THEN CAST(trim(k) AS DECIMAL(38,12)) END")

ZONE_LOOKUP_SQL = r"""
WITH pairs AS (SELECT DISTINCT iu_ac, geo_point_2d FROM readings),
pts AS (
  SELECT iu_ac, geo_point_2d,
         CAST(string_split(geo_point_2d, ', ')[1] AS DOUBLE) AS lat,
         CAST(string_split(geo_point_2d, ', ')[2] AS DOUBLE) AS lon
  FROM pairs
  WHERE len(string_split(geo_point_2d, ', ')) = 2
    AND regexp_full_match(string_split(geo_point_2d, ', ')[1], '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(string_split(geo_point_2d, ', ')[2], '-?[0-9]+(\.[0-9]+)?')
),
rings AS (
  SELECT zone_ord, c_qu, CAST(json_extract(geom, '$.coordinates[0]') AS DOUBLE[][]) AS ring
  FROM zones
  WHERE json_valid(geom) AND json_extract_string(geom, '$.type') = 'Polygon'
),
edges AS (
  SELECT zone_ord, c_qu,
         ring[i][1] AS x1, ring[i][2] AS y1,
         ring[(i % len(ring)) + 1][1] AS x2, ring[(i % len(ring)) + 1][2] AS y2
  FROM rings, generate_series(1, len(ring)) AS g(i)
),
crossings AS (
  SELECT p.iu_ac, p.geo_point_2d, e.zone_ord, e.c_qu,
         sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
                   AND p.lon < (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1
                  THEN 1 ELSE 0 END) AS n
  FROM pts p, edges e
  GROUP BY ALL
),
firsts AS (
  SELECT iu_ac, geo_point_2d, arg_min(c_qu, zone_ord) AS c_qu
  FROM crossings WHERE n % 2 = 1 GROUP BY ALL
)
SELECT a.iu_ac, a.geo_point_2d, f.c_qu
FROM pairs a LEFT JOIN firsts f
  ON a.iu_ac = f.iu_ac AND a.geo_point_2d IS NOT DISTINCT FROM f.geo_point_2d
"""

_REPORT_BASE = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
measured AS (
  SELECT r.iu_ac, r.t_1h, {_MEASURE} AS m FROM readings r
),
joined AS (
  SELECT m.t_1h, z.c_qu, z.c_ar, z.geom, m.m, m.iu_ac
  FROM measured m JOIN lookup l ON m.iu_ac = l.iu_ac
  JOIN zones z ON z.c_qu = l.c_qu
  WHERE m.m IS NOT NULL
)
"""

_BAND = ("CASE WHEN k >= 0 AND k < 15 THEN 0 WHEN k >= 15 AND k < 30 THEN 1 "
         "WHEN k >= 30 AND k < 50 THEN 2 ELSE 3 END")

CONGESTION_REPORT_SQL = _REPORT_BASE + f"""
SELECT t_1h, c_qu, c_ar, geom, k, CAST({_BAND} AS INTEGER) AS risk
FROM (SELECT t_1h, c_qu, c_ar, geom, CAST(avg(m) AS DOUBLE) AS k FROM joined GROUP BY ALL)
"""

DISTRICT_HOURLY_MEAN_SQL = _REPORT_BASE + f"""
SELECT t_1h, c_ar, k, CAST({_BAND} AS INTEGER) AS risk, n_zones
FROM (SELECT t_1h, c_ar, CAST(avg(m) AS DOUBLE) AS k, count(DISTINCT c_qu) AS n_zones
      FROM joined GROUP BY ALL)
"""

# -- zone report and its summaries ----------------------------------------------

_REPORT_CTE = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
measured AS (SELECT r.iu_ac, r.t_1h, {_MEASURE} AS m FROM readings r),
joined AS (
  SELECT m.t_1h, z.c_qu, z.c_ar, z.geom, m.m FROM measured m
  JOIN lookup l ON m.iu_ac = l.iu_ac JOIN zones z ON z.c_qu = l.c_qu WHERE m.m IS NOT NULL
),
report AS (
  SELECT t_1h, c_qu, c_ar, geom, k, CAST({_BAND} AS INTEGER) AS risk
  FROM (SELECT t_1h, c_qu, c_ar, geom, CAST(avg(m) AS DOUBLE) AS k FROM joined GROUP BY ALL)
)
"""

ORDER_REPORT_SQL = _REPORT_CTE + """
SELECT *, row_number() OVER (ORDER BY t_1h, c_qu, c_ar, geom) AS position FROM report
"""

DISTRICT_BAND_SHARES_SQL = _REPORT_CTE + """
SELECT t_1h, c_ar, count(*) AS n_zones, count(*) FILTER (risk = 0) AS n_green,
       count(*) FILTER (risk = 1) AS n_yellow, count(*) FILTER (risk = 2) AS n_orange,
       count(*) FILTER (risk = 3) AS n_red
FROM report GROUP BY ALL
"""

CITY_HOURLY_SUMMARY_SQL = _REPORT_CTE + """
SELECT t_1h, count(*) AS n_zones, count(*) FILTER (risk = 3) AS n_red, avg(k) AS mean_zone_k,
       max(k) AS max_zone_k
FROM report GROUP BY ALL
"""

BAND_HOURS_PER_ZONE_DAY_SQL = _REPORT_CTE + """
SELECT c_qu, substr(t_1h, 1, 10) AS local_date, count(*) AS n_hours,
       count(*) FILTER (risk = 0) AS n_green, count(*) FILTER (risk = 1) AS n_yellow,
       count(*) FILTER (risk = 2) AS n_orange, count(*) FILTER (risk = 3) AS n_red
FROM report GROUP BY ALL
"""

_INSTANT = "strptime(t_1h, '%Y-%m-%dT%H:%M:%S%z')"

BAND_TRANSITIONS_SQL = _REPORT_CTE + f"""
, bands AS (SELECT c_qu, {_INSTANT} AS instant, max(risk) AS risk FROM report GROUP BY ALL),
lagged AS (
  SELECT c_qu, instant AS hour, lag(instant) OVER w AS prev_hour, lag(risk) OVER w AS prev_risk, risk
  FROM bands WINDOW w AS (PARTITION BY c_qu ORDER BY instant)
)
SELECT c_qu, hour, prev_hour, CAST(prev_risk AS INTEGER) AS prev_risk, CAST(risk AS INTEGER) AS risk
FROM lagged WHERE prev_risk IS NOT NULL AND prev_risk <> risk
"""

LONGEST_RED_STREAK_SQL = _REPORT_CTE + f"""
, bands AS (SELECT c_qu, {_INSTANT} AS instant, max(risk) AS risk FROM report GROUP BY ALL),
red AS (
  SELECT c_qu, instant,
         epoch(instant) - 3600 * row_number() OVER (PARTITION BY c_qu ORDER BY instant) AS island
  FROM bands WHERE risk = 3
),
streaks AS (
  SELECT c_qu, count(*) AS n_hours, min(instant) AS streak_start, max(instant) AS streak_end
  FROM red GROUP BY c_qu, island
)
SELECT c_qu, n_hours, streak_start, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY c_qu ORDER BY n_hours DESC, streak_start) AS rn FROM streaks
) WHERE rn = 1
"""

PEAK_HOUR_PER_ZONE_DAY_SQL = _REPORT_CTE + """
, days AS (
  SELECT c_qu, substr(t_1h, 1, 10) AS local_date, t_1h, k, risk,
         row_number() OVER (PARTITION BY c_qu, substr(t_1h, 1, 10) ORDER BY k DESC, t_1h) AS rn,
         count(*) OVER (PARTITION BY c_qu, substr(t_1h, 1, 10)) AS n_hours
  FROM report
)
SELECT c_qu, local_date, t_1h AS peak_t_1h, k AS peak_k, risk AS peak_risk, n_hours FROM days WHERE rn = 1
"""

TOP_CONGESTED_ZONES_PER_HOUR_SQL = _REPORT_CTE + """
SELECT t_1h, CAST(rank AS INTEGER) AS rank, c_qu, c_ar, k, risk FROM (
  SELECT *, row_number() OVER (PARTITION BY t_1h ORDER BY k DESC, c_qu, c_ar, geom) AS rank FROM report
) WHERE rank <= 5
"""

ZONE_DAILY_SUMMARY_SQL = _REPORT_CTE + f"""
SELECT c_qu, local_date, mean_k, min_k, max_k, n_hours,
       CAST(CASE WHEN mean_k >= 0 AND mean_k < 15 THEN 0 WHEN mean_k >= 15 AND mean_k < 30 THEN 1
                 WHEN mean_k >= 30 AND mean_k < 50 THEN 2 ELSE 3 END AS INTEGER) AS risk
FROM (SELECT c_qu, substr(t_1h, 1, 10) AS local_date, avg(k) AS mean_k, min(k) AS min_k, max(k) AS max_k,
             count(*) AS n_hours FROM report GROUP BY ALL)
"""

WEEKLY_ZONE_TREND_SQL = _REPORT_CTE + """
, weekly AS (
  SELECT c_qu, strftime(date_trunc('week', CAST(substr(t_1h, 1, 10) AS DATE)), '%Y-%m-%d') AS week_start,
         avg(k) AS mean_k
  FROM report GROUP BY ALL
)
SELECT w.c_qu, w.week_start, w.mean_k, w.mean_k - p.mean_k AS change
FROM weekly w LEFT JOIN weekly p
  ON p.c_qu = w.c_qu AND CAST(p.week_start AS DATE) + INTERVAL 7 DAY = CAST(w.week_start AS DATE)
"""

ZONE_HOUR_OF_DAY_PROFILE_SQL = _REPORT_CTE + """
SELECT c_qu, day_kind, hour, k, n_days,
       CAST(CASE WHEN k >= 0 AND k < 15 THEN 0 WHEN k >= 15 AND k < 30 THEN 1
                 WHEN k >= 30 AND k < 50 THEN 2 ELSE 3 END AS INTEGER) AS risk
FROM (
  SELECT c_qu, CASE WHEN dayofweek(CAST(substr(t_1h, 1, 10) AS DATE)) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
           AS day_kind,
         CAST(substr(t_1h, 12, 2) AS INTEGER) AS hour, avg(k) AS k, count(*) AS n_days
  FROM report GROUP BY ALL
)
"""

CHOROPLETH_LAYER_SQL = _REPORT_CTE + """
SELECT t_1h, c_qu, c_ar, 'Paris : ' || split_part(replace(t_1h, 'T', ' '), '+', 1) AS title, geom, risk,
       CASE risk WHEN 0 THEN 'green' WHEN 1 THEN 'yellow' WHEN 2 THEN 'orange' ELSE 'red' END AS colour
FROM report
"""

LABEL_LAYER_SQL = _REPORT_CTE + """
SELECT DISTINCT z.c_qu, z.geom_x_y, CAST(string_split(z.geom_x_y, ', ')[1] AS DOUBLE) AS lat,
       CAST(string_split(z.geom_x_y, ', ')[2] AS DOUBLE) AS lon, z.c_qu AS label
FROM (SELECT DISTINCT c_qu FROM report) r JOIN zones z ON z.c_qu = r.c_qu
WHERE len(string_split(z.geom_x_y, ', ')) = 2
  AND regexp_full_match(string_split(z.geom_x_y, ', ')[1], '-?[0-9]+(\\.[0-9]+)?')
  AND regexp_full_match(string_split(z.geom_x_y, ', ')[2], '-?[0-9]+(\\.[0-9]+)?')
"""

REPORT_FOR_HOUR_SQL = _REPORT_CTE + f"""
SELECT * FROM report
WHERE t_1h = (SELECT arg_max(t_1h, {_INSTANT}) FROM readings WHERE {_INSTANT} IS NOT NULL)
"""

_DISTRICT_CTE = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
measured AS (SELECT r.iu_ac, r.t_1h, {_MEASURE} AS m FROM readings r),
joined AS (
  SELECT m.t_1h, z.c_qu, z.c_ar, m.m FROM measured m
  JOIN lookup l ON m.iu_ac = l.iu_ac JOIN zones z ON z.c_qu = l.c_qu WHERE m.m IS NOT NULL
),
district AS (
  SELECT t_1h, c_ar, k, CAST({_BAND} AS INTEGER) AS risk, n_zones
  FROM (SELECT t_1h, c_ar, CAST(avg(m) AS DOUBLE) AS k, count(DISTINCT c_qu) AS n_zones FROM joined GROUP BY ALL)
)
"""

DISTRICT_DAILY_SUMMARY_SQL = _DISTRICT_CTE + """
SELECT c_ar, substr(t_1h, 1, 10) AS local_date, avg(k) AS mean_k,
       arg_min(t_1h, (-k, t_1h)) AS peak_t_1h,
       count(*) FILTER (risk = 3) AS n_red, count(*) AS n_hours
FROM district GROUP BY ALL
"""

DISTRICT_HOUR_OF_DAY_PROFILE_SQL = _DISTRICT_CTE + """
SELECT c_ar, hour, k, n_days,
       CAST(CASE WHEN k >= 0 AND k < 15 THEN 0 WHEN k >= 15 AND k < 30 THEN 1
                 WHEN k >= 30 AND k < 50 THEN 2 ELSE 3 END AS INTEGER) AS risk
FROM (SELECT c_ar, CAST(substr(t_1h, 12, 2) AS INTEGER) AS hour, avg(k) AS k, count(*) AS n_days
      FROM district GROUP BY ALL)
"""

ZONE_HOURLY_MEAN_NARROW_SQL = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
measured AS (SELECT r.iu_ac, r.t_1h, {_MEASURE} AS m FROM readings r),
joined AS (
  SELECT m.t_1h, z.c_qu, z.c_ar, m.m FROM measured m
  JOIN lookup l ON m.iu_ac = l.iu_ac JOIN zones z ON z.c_qu = l.c_qu WHERE m.m IS NOT NULL
),
custom AS (
  SELECT c_qu, arg_min(CASE WHEN json_valid(geom)
                            THEN replace(CAST(json_extract(geom, '$.coordinates') AS VARCHAR), ',', ', ') END,
                       zone_ord) AS geom_custom
  FROM zones GROUP BY c_qu
)
SELECT j.t_1h, j.c_qu, j.c_ar, j.k, CAST(CASE WHEN k >= 0 AND k < 15 THEN 0 WHEN k >= 15 AND k < 30 THEN 1
       WHEN k >= 30 AND k < 50 THEN 2 ELSE 3 END AS INTEGER) AS risk, c.geom_custom
FROM (SELECT t_1h, c_qu, c_ar, CAST(avg(m) AS DOUBLE) AS k FROM joined GROUP BY ALL) j
LEFT JOIN custom c ON c.c_qu = j.c_qu
"""

PUBLISH_ZONES_SQL = """
SELECT zone_ord, c_qu, l_qu, c_ar, geom_x_y, geom,
       CASE WHEN json_valid(geom) THEN replace(CAST(json_extract(geom, '$.coordinates') AS VARCHAR), ',', ', ')
       END AS geom_custom
FROM zones
"""

# -- daily jobs and windows ---------------------------------------------------------

_READINGS = "iu_ac, libelle, t_1h, q, k, etat_trafic, etat_barre, geo_point_2d, run_date, fetched_at"
_LATEST_RUN = "(SELECT max(run_date) FROM readings)"

CLEAN_DAY_SQL = f"""
SELECT {_READINGS}, substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month,
       substr(run_date, 9, 2) AS day
FROM readings WHERE run_date = {_LATEST_RUN}
"""

_ENRICH_SELECT = """
SELECT l.c_qu, r.iu_ac, r.libelle, r.t_1h, r.q, r.k, r.etat_trafic, r.etat_barre, r.geo_point_2d, r.run_date,
       r.fetched_at, substr(r.run_date, 1, 4) AS year, substr(r.run_date, 6, 2) AS month,
       substr(r.run_date, 9, 2) AS day, z.l_qu, z.c_ar, z.geom, z.geom_x_y
FROM readings r LEFT JOIN lookup l ON l.iu_ac = r.iu_ac LEFT JOIN zones z ON z.c_qu = l.c_qu
"""

ENRICH_DAY_SQL = f"WITH lookup AS ({ZONE_LOOKUP_SQL})" + _ENRICH_SELECT + f"WHERE r.run_date = {_LATEST_RUN}"

BACKFILL_ENRICH_SQL = f"WITH lookup AS ({ZONE_LOOKUP_SQL})" + _ENRICH_SELECT

MERGE_LATEST_FETCH_SQL = f"""
SELECT DISTINCT {_READINGS} FROM (
  SELECT *, max(fetched_at) OVER (PARTITION BY iu_ac, t_1h) AS latest FROM readings
) WHERE fetched_at = latest
"""

CONGESTION_REPORT_DEDUP_SQL = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
latest AS ({MERGE_LATEST_FETCH_SQL}),
placed AS (
  SELECT r.iu_ac, r.t_1h, l.c_qu, {_MEASURE} AS m FROM latest r
  JOIN lookup l ON l.iu_ac = r.iu_ac AND l.geo_point_2d IS NOT DISTINCT FROM r.geo_point_2d
  WHERE l.c_qu IS NOT NULL
),
first_ar AS (SELECT c_qu, arg_min(c_ar, zone_ord) AS c_ar FROM zones GROUP BY c_qu)
SELECT p.t_1h, p.c_qu, f.c_ar, k, CAST({_BAND} AS INTEGER) AS risk, n_readings, n_sensors
FROM (SELECT t_1h, c_qu, CAST(avg(m) AS DOUBLE) AS k, count(*) AS n_readings, count(DISTINCT iu_ac) AS n_sensors
      FROM placed WHERE m IS NOT NULL GROUP BY ALL) p
JOIN first_ar f ON f.c_qu = p.c_qu
"""

FETCH_DAY_WINDOW_SQL = f"""
SELECT {_READINGS} FROM readings
WHERE {_INSTANT} BETWEEN CAST({_LATEST_RUN} || ' 00:00:00+00' AS TIMESTAMPTZ) - INTERVAL 24 HOUR
                     AND CAST({_LATEST_RUN} || ' 00:00:00+00' AS TIMESTAMPTZ)
"""

TRAILING_WINDOW_READINGS_SQL = f"""
SELECT {_READINGS} FROM readings
WHERE {_INSTANT} BETWEEN (SELECT max({_INSTANT}) FROM readings) - INTERVAL 24 HOUR
                     AND (SELECT max({_INSTANT}) FROM readings)
"""

LATEST_READINGS_SQL = f"""
SELECT {_READINGS}, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY {_INSTANT} DESC, iu_ac, libelle NULLS FIRST, t_1h NULLS FIRST,
                               q NULLS FIRST, k NULLS FIRST, etat_trafic NULLS FIRST, etat_barre NULLS FIRST,
                               geo_point_2d NULLS FIRST, run_date NULLS FIRST, fetched_at NULLS FIRST) AS rank
  FROM readings WHERE {_INSTANT} IS NOT NULL
) WHERE rank <= 10000
"""

# -- quality ------------------------------------------------------------------------------

_DEC = "regexp_full_match(trim(k), '-?[0-9]+(\\.[0-9]+)?')"
_VAL = f"CASE WHEN {_DEC} THEN CAST(trim(k) AS DOUBLE) END"

MEASURE_VALUE_PROFILE_SQL = f"""
SELECT run_date, count(*) AS n_rows,
  count(*) FILTER (k IS NULL) AS n_null,
  count(*) FILTER (k IS NOT NULL AND trim(k) = '') AS n_empty,
  count(*) FILTER (k IS NOT NULL AND trim(k) <> '' AND lower(trim(k)) = 'nan') AS n_nan,
  count(*) FILTER (k IS NOT NULL AND trim(k) <> '' AND lower(trim(k)) <> 'nan' AND NOT {_DEC}) AS n_other_text,
  count(*) FILTER ({_DEC} AND {_VAL} < 0) AS n_negative,
  count(*) FILTER ({_DEC} AND {_VAL} > 100) AS n_over_100,
  count(*) FILTER ({_DEC} AND {_VAL} BETWEEN 0 AND 100) AS n_valid
FROM readings GROUP BY run_date
"""

SENSOR_DAILY_QUALITY_SQL = f"""
SELECT iu_ac, run_date, count(*) AS n_rows, count(DISTINCT t_1h) AS n_hours,
  count(*) FILTER (k IS NULL OR trim(k) = '') AS n_missing,
  count(*) FILTER (k IS NOT NULL AND trim(k) <> '' AND NOT {_DEC}) AS n_bad,
  count(*) FILTER ({_DEC} AND ({_VAL} < 0 OR {_VAL} > 100)) AS n_out_of_range,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readings r2
                                    WHERE r2.iu_ac = r.iu_ac AND r2.run_date = r.run_date)) AS n_repeats
FROM readings r GROUP BY iu_ac, run_date
"""

DUPLICATE_READINGS_AUDIT_SQL = f"""
SELECT {_READINGS}, count(*) AS copies FROM readings GROUP BY ALL HAVING count(*) >= 2
"""

SENSOR_MISSING_HOURS_SQL = f"""
SELECT iu_ac, first_hour, last_hour, expected, present, expected - present AS missing FROM (
  SELECT iu_ac, min(i) AS first_hour, max(i) AS last_hour,
         CAST((epoch(max(i)) - epoch(min(i))) / 3600 AS BIGINT) + 1 AS expected, count(DISTINCT i) AS present
  FROM (SELECT iu_ac, {_INSTANT} AS i FROM readings) WHERE i IS NOT NULL GROUP BY iu_ac
)
"""

SENSOR_GAP_RUNS_SQL = f"""
SELECT iu_ac, prev + INTERVAL 1 HOUR AS gap_start, i - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(i) - epoch(prev)) / 3600 AS BIGINT) - 1 AS n_hours
FROM (SELECT iu_ac, i, lag(i) OVER (PARTITION BY iu_ac ORDER BY i) AS prev
      FROM (SELECT DISTINCT iu_ac, {_INSTANT} AS i FROM readings) WHERE i IS NOT NULL)
WHERE CAST((epoch(i) - epoch(prev)) / 3600 AS BIGINT) - 1 >= 3
"""

SENSOR_CATALOG_SQL = f"""
WITH labels AS (
  SELECT iu_ac, arg_min(libelle, (-n, libelle)) AS libelle
  FROM (SELECT iu_ac, libelle, count(*) AS n FROM readings WHERE libelle IS NOT NULL GROUP BY ALL) GROUP BY iu_ac
)
SELECT r.iu_ac, l.libelle, count(DISTINCT geo_point_2d) AS n_positions, min({_INSTANT}) AS first_seen,
       max({_INSTANT}) AS last_seen, count(*) AS n_rows, count(DISTINCT run_date) AS n_run_dates
FROM readings r LEFT JOIN labels l ON l.iu_ac = r.iu_ac GROUP BY r.iu_ac, l.libelle
"""

TRAFFIC_STATE_CROSSCHECK_SQL = f"""
SELECT etat_trafic, CAST(CASE WHEN {_VAL} IS NULL THEN NULL WHEN {_VAL} >= 0 AND {_VAL} < 15 THEN 0
                              WHEN {_VAL} >= 15 AND {_VAL} < 30 THEN 1 WHEN {_VAL} >= 30 AND {_VAL} < 50 THEN 2
                              ELSE 3 END AS INTEGER) AS band, count(*) AS n_rows
FROM readings GROUP BY ALL
"""

TOP_BUSY_SENSORS_SQL = """
SELECT iu_ac, CAST(rank AS INTEGER) AS rank, n_rows, n_rows / (SELECT count(*) FROM readings) AS share FROM (
  SELECT iu_ac, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, iu_ac) AS rank
  FROM readings GROUP BY iu_ac
) WHERE rank <= 20
"""

SENSOR_HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT iu_ac, CAST(substr(t_1h, 12, 2) AS INTEGER) AS hour, CAST(avg(m) AS DOUBLE) AS k, count(*) AS n
FROM (SELECT iu_ac, t_1h, {_MEASURE} AS m FROM readings) WHERE m IS NOT NULL GROUP BY ALL
"""

RUN_COVERAGE_SQL = """
WITH dates AS (SELECT run_date FROM readings UNION SELECT run_date FROM task_runs),
landed AS (SELECT run_date, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_fetches,
                  count(DISTINCT iu_ac) AS n_sensors, count(DISTINCT t_1h) AS n_hours FROM readings GROUP BY ALL),
merged AS (SELECT run_date, bool_or(task_id = 'merge' AND state = 'success') AS ok FROM task_runs GROUP BY ALL)
SELECT d.run_date, coalesce(n_rows, 0) AS n_rows, coalesce(n_fetches, 0) AS n_fetches,
       coalesce(n_sensors, 0) AS n_sensors, coalesce(n_hours, 0) AS n_hours, coalesce(ok, false) AS merge_ok
FROM dates d LEFT JOIN landed USING (run_date) LEFT JOIN merged USING (run_date)
"""

TASK_RETRY_SUMMARY_SQL = """
WITH tries AS (SELECT DISTINCT ON (dag_id, run_date, task_id, try_number) * FROM task_runs)
SELECT task_id, count(DISTINCT run_date) AS n_dates, count(*) AS n_tries,
       count(*) FILTER (state = 'failed') AS n_failed,
       count(DISTINCT run_date) FILTER (state = 'success') AS n_done,
       (SELECT count(*) FROM (SELECT run_date FROM tries t2 WHERE t2.task_id = t.task_id
                              GROUP BY run_date HAVING count(*) > 1)) AS n_retried,
       avg(epoch(end_ts) - epoch(start_ts)) FILTER (end_ts IS NOT NULL) AS mean_seconds
FROM tries t GROUP BY task_id
"""

RUNS_TO_BACKFILL_SQL = """
WITH dates AS (
  SELECT strftime(d, '%Y-%m-%d') AS run_date
  FROM generate_series(CAST((SELECT min(run_date) FROM task_runs) AS DATE),
                       CAST((SELECT max(run_date) FROM task_runs) AS DATE), INTERVAL 1 DAY) AS g(d)
),
tasks AS (SELECT unnest(['clean', 'execute_command', 'merge']) AS task_id),
missing AS (
  SELECT d.run_date, t.task_id FROM dates d, tasks t
  WHERE NOT EXISTS (SELECT 1 FROM task_runs r WHERE r.run_date = d.run_date AND r.task_id = t.task_id
                    AND r.state = 'success')
)
SELECT run_date,
       CASE WHEN EXISTS (SELECT 1 FROM task_runs r WHERE r.run_date = m.run_date) THEN 'incomplete'
            ELSE 'not_run' END AS status,
       list_sort(list(task_id)) AS missing_tasks
FROM missing m GROUP BY run_date
"""

_BOUNDS = """bounds AS (SELECT run_date, min(fetched_at) AS f, max(fetched_at) AS l FROM readings GROUP BY run_date
                        HAVING min(fetched_at) < max(fetched_at))"""

REFETCH_CORRECTIONS_SQL = f"""
WITH {_BOUNDS},
firsts AS (
  SELECT r.run_date, iu_ac, t_1h, min(k) AS k, any_value(f) AS f FROM readings r JOIN bounds b USING (run_date)
  WHERE r.fetched_at = b.f GROUP BY ALL HAVING count(DISTINCT coalesce(k, chr(0) || 'null')) = 1
),
lasts AS (
  SELECT r.run_date, iu_ac, t_1h, min(k) AS k, any_value(l) AS l FROM readings r JOIN bounds b USING (run_date)
  WHERE r.fetched_at = b.l GROUP BY ALL HAVING count(DISTINCT coalesce(k, chr(0) || 'null')) = 1
)
SELECT a.run_date, a.iu_ac, a.t_1h, a.k AS k_first, b.k AS k_last, a.f AS fetched_first, b.l AS fetched_last
FROM firsts a JOIN lasts b USING (run_date, iu_ac, t_1h) WHERE a.k IS DISTINCT FROM b.k
"""

LATE_ROWS_SQL = f"""
WITH {_BOUNDS}
SELECT DISTINCT {', '.join('r.' + c for c in _READINGS.split(', '))}
FROM readings r JOIN bounds b ON r.run_date = b.run_date AND r.fetched_at = b.l
WHERE NOT EXISTS (SELECT 1 FROM readings o WHERE o.run_date = r.run_date AND o.fetched_at = b.f
                  AND o.iu_ac = r.iu_ac AND o.t_1h = r.t_1h AND o.geo_point_2d IS NOT DISTINCT FROM r.geo_point_2d)
"""

RUN_OVERLAP_ROWS_SQL = """
WITH sets AS (
  SELECT run_date, iu_ac, t_1h, list_sort(list(DISTINCT coalesce(k, chr(0)) || chr(1) || coalesce(geo_point_2d, chr(0))))
         AS vals
  FROM readings GROUP BY ALL
),
dates AS (SELECT DISTINCT run_date FROM readings),
pairs AS (
  SELECT b.run_date, a.vals <> b.vals AS differ FROM sets a JOIN sets b
    ON a.iu_ac = b.iu_ac AND a.t_1h = b.t_1h
   AND CAST(a.run_date AS DATE) + INTERVAL 1 DAY = CAST(b.run_date AS DATE)
)
SELECT d.run_date, coalesce(count(p.run_date), 0) AS n_pairs, count(*) FILTER (p.differ) AS n_disagree
FROM dates d JOIN dates e ON CAST(e.run_date AS DATE) + INTERVAL 1 DAY = CAST(d.run_date AS DATE)
LEFT JOIN pairs p ON p.run_date = d.run_date GROUP BY d.run_date
"""

ENRICH_FANOUT_CHECK_SQL = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
enriched AS ({_ENRICH_SELECT}),
fan AS (
  SELECT DISTINCT l.iu_ac FROM lookup l
  WHERE (SELECT count(*) FROM lookup l2 WHERE l2.iu_ac = l.iu_ac) > 1
     OR (SELECT count(*) FROM zones z WHERE z.c_qu = l.c_qu) > 1
)
SELECT run_date,
       (SELECT count(*) FROM readings r WHERE r.run_date = e.run_date) AS n_clean,
       count(*) AS n_enriched, count(*) FILTER (c_qu IS NULL) AS n_unplaced,
       count(*) FILTER (c_qu IS NOT NULL AND c_ar IS NULL) AS n_no_zone,
       (SELECT count(*) FROM readings r WHERE r.run_date = e.run_date AND r.iu_ac IN (SELECT iu_ac FROM fan))
         AS n_fanned
FROM enriched e GROUP BY run_date
"""

VALIDATE_READINGS_SQL = f"""
SELECT * FROM (
  SELECT {_READINGS}, list_sort(list_filter([
    CASE WHEN t_1h IS NULL OR NOT regexp_full_match(t_1h, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}')
              OR try_strptime(t_1h, '%Y-%m-%dT%H:%M:%S%z') IS NULL THEN 'bad_hour' END,
    CASE WHEN k IS NOT NULL AND trim(k) <> '' AND NOT {_DEC} THEN 'bad_k' END,
    CASE WHEN {_DEC} AND ({_VAL} < 0 OR {_VAL} > 100) THEN 'k_out_of_range' END,
    CASE WHEN geo_point_2d IS NULL OR len(string_split(geo_point_2d, ', ')) <> 2
              OR NOT regexp_full_match(string_split(geo_point_2d, ', ')[1], '-?[0-9]+(\\.[0-9]+)?')
              OR NOT regexp_full_match(string_split(geo_point_2d, ', ')[2], '-?[0-9]+(\\.[0-9]+)?')
              OR NOT CAST(string_split(geo_point_2d, ', ')[1] AS DOUBLE) BETWEEN -90 AND 90
              OR NOT CAST(string_split(geo_point_2d, ', ')[2] AS DOUBLE) BETWEEN -180 AND 180
         THEN 'bad_point' END], lambda x: x IS NOT NULL)) AS reasons
  FROM readings
) WHERE len(reasons) > 0
"""

ZONE_SENSOR_COUNTS_SQL = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
placed AS (
  SELECT r.iu_ac, r.geo_point_2d, l.c_qu, {_MEASURE} AS m FROM readings r
  JOIN lookup l ON l.iu_ac = r.iu_ac AND l.geo_point_2d IS NOT DISTINCT FROM r.geo_point_2d
  WHERE l.c_qu IS NOT NULL
),
agg AS (SELECT c_qu, count(DISTINCT iu_ac) AS n_sensors,
               count(DISTINCT (iu_ac, coalesce(geo_point_2d, chr(0)))) AS n_positions,
               count(*) AS n_rows, count(m) AS n_measures FROM placed GROUP BY c_qu)
SELECT z.c_qu, coalesce(n_sensors, 0) AS n_sensors, coalesce(n_positions, 0) AS n_positions,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_measures, 0) AS n_measures
FROM (SELECT DISTINCT c_qu FROM zones) z LEFT JOIN agg USING (c_qu)
"""

MOVED_SENSORS_SQL = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
pos AS (
  SELECT iu_ac, geo_point_2d, min({_INSTANT}) AS first_hour, max({_INSTANT}) AS last_hour, count(*) AS n_rows
  FROM readings WHERE geo_point_2d IS NOT NULL GROUP BY ALL
)
SELECT p.*, l.c_qu FROM pos p LEFT JOIN lookup l ON l.iu_ac = p.iu_ac AND l.geo_point_2d = p.geo_point_2d
WHERE p.iu_ac IN (SELECT iu_ac FROM pos GROUP BY iu_ac HAVING count(*) > 1)
"""

ZONE_GEOMETRY_AUDIT_SQL = """
WITH v AS (SELECT zone_ord, c_qu, CASE WHEN json_valid(geom) THEN geom END AS geom FROM zones),
g AS (
  SELECT zone_ord, c_qu, geom IS NOT NULL AS ok, json_extract_string(geom, '$.type') AS t, geom FROM v
),
rings AS (
  SELECT zone_ord, c_qu, ok, t,
         CASE WHEN t = 'Polygon' THEN json_array_length(geom, '$.coordinates')
              WHEN t = 'MultiPolygon' THEN (SELECT sum(json_array_length(p)) FROM unnest(
                  CAST(json_extract(geom, '$.coordinates') AS JSON[])) AS u(p)) END AS n_rings,
         CASE WHEN t = 'Polygon' THEN CAST(json_extract(geom, '$.coordinates[0]') AS DOUBLE[][])
              WHEN t = 'MultiPolygon' THEN CAST(json_extract(geom, '$.coordinates[0][0]') AS DOUBLE[][]) END AS ring
  FROM g
)
SELECT zone_ord, c_qu, CASE WHEN ok THEN t END AS geom_type, CAST(n_rings AS INTEGER) AS n_rings,
       CAST(len(ring) AS INTEGER) AS n_points, CASE WHEN len(ring) > 0 THEN ring[1] = ring[len(ring)] END AS closed,
       coalesce(t = 'Polygon' AND n_rings > 1, false) AS has_holes,
       count(*) OVER (PARTITION BY c_qu) > 1 AS repeated_id,
       coalesce(t = 'Polygon' AND len(ring) >= 4, false) AS usable
FROM rings
"""

UNPLACED_SENSORS_SQL = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
un AS (SELECT iu_ac, geo_point_2d FROM lookup WHERE c_qu IS NULL),
pts AS (
  SELECT iu_ac, geo_point_2d, CAST(string_split(geo_point_2d, ', ')[1] AS DOUBLE) AS lat,
         CAST(string_split(geo_point_2d, ', ')[2] AS DOUBLE) AS lon
  FROM un WHERE len(string_split(geo_point_2d, ', ')) = 2
    AND regexp_full_match(string_split(geo_point_2d, ', ')[1], '-?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(string_split(geo_point_2d, ', ')[2], '-?[0-9]+(\\.[0-9]+)?')
),
rings AS (
  SELECT zone_ord, CAST(json_extract(geom, '$.coordinates[0][0]') AS DOUBLE[][]) AS ring FROM zones
  WHERE json_valid(geom) AND json_extract_string(geom, '$.type') = 'MultiPolygon'
),
edges AS (
  SELECT zone_ord, ring[i][1] AS x1, ring[i][2] AS y1, ring[(i % len(ring)) + 1][1] AS x2,
         ring[(i % len(ring)) + 1][2] AS y2
  FROM rings, generate_series(1, len(ring)) AS g(i)
),
inside AS (
  SELECT DISTINCT iu_ac, geo_point_2d FROM (
    SELECT p.iu_ac, p.geo_point_2d, e.zone_ord,
           sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
                     AND p.lon < (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS n
    FROM pts p, edges e GROUP BY ALL) WHERE n % 2 = 1
)
SELECT u.iu_ac, u.geo_point_2d,
       CASE WHEN p.iu_ac IS NULL THEN 'no_point' WHEN i.iu_ac IS NOT NULL THEN 'unusable_zone' ELSE 'outside' END
         AS reason
FROM un u
LEFT JOIN pts p ON p.iu_ac = u.iu_ac AND p.geo_point_2d IS NOT DISTINCT FROM u.geo_point_2d
LEFT JOIN inside i ON i.iu_ac = u.iu_ac AND i.geo_point_2d IS NOT DISTINCT FROM u.geo_point_2d
"""

STREAM_ZONE_HOURLY_CONGESTION_SQL = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}),
measured AS (
  SELECT r.iu_ac, r.t_1h, {_MEASURE} AS m FROM readings r
  WHERE r.fetched_at <= strptime(r.t_1h, '%Y-%m-%dT%H:%M:%S%z') + INTERVAL 48 HOUR
),
joined AS (
  SELECT m.t_1h, z.c_qu, z.c_ar, z.geom, m.m FROM measured m
  JOIN lookup l ON m.iu_ac = l.iu_ac JOIN zones z ON z.c_qu = l.c_qu WHERE m.m IS NOT NULL
)
SELECT t_1h, c_qu, c_ar, geom, k, CAST({_BAND} AS INTEGER) AS risk
FROM (SELECT t_1h, c_qu, c_ar, geom, CAST(avg(m) AS DOUBLE) AS k FROM joined GROUP BY ALL)
"""

REFRESH_ZONE_LOOKUP_SQL = ZONE_LOOKUP_SQL

DISTRICT_ZONE_COVERAGE_SQL = _REPORT_CTE + """
, listed AS (SELECT c_ar, count(DISTINCT c_qu) AS n_zones FROM zones GROUP BY c_ar),
reported AS (SELECT c_ar, substr(t_1h, 1, 10) AS local_date, count(DISTINCT c_qu) AS n_reported
             FROM report GROUP BY ALL)
SELECT r.c_ar, r.local_date, l.n_zones, r.n_reported, r.n_reported / l.n_zones AS coverage
FROM reported r JOIN listed l USING (c_ar)
"""

ZONE_HOUR_BAND_HEATMAP_SQL = _REPORT_CTE + """
SELECT c_qu, CAST(substr(t_1h, 12, 2) AS INTEGER) AS hour, count(*) AS n_rows,
       count(*) FILTER (risk = 0) / count(*) AS share_green, count(*) FILTER (risk = 1) / count(*) AS share_yellow,
       count(*) FILTER (risk = 2) / count(*) AS share_orange, count(*) FILTER (risk = 3) / count(*) AS share_red
FROM report GROUP BY ALL
"""

SENSOR_DRIFT_CHECK_SQL = f"""
WITH pos AS (
  SELECT iu_ac, geo_point_2d, min({_INSTANT}) AS first_hour, max({_INSTANT}) AS last_hour,
         count({_MEASURE}) AS n_measures, CAST(avg({_MEASURE}) AS DOUBLE) AS mean_k
  FROM readings WHERE geo_point_2d IS NOT NULL GROUP BY ALL
),
moved AS (SELECT * FROM pos WHERE iu_ac IN (SELECT iu_ac FROM pos GROUP BY iu_ac HAVING count(*) > 1))
SELECT iu_ac, geo_point_2d, first_hour, last_hour, n_measures, mean_k,
       lag(geo_point_2d) OVER w AS prev_geo_point_2d, lag(mean_k) OVER w AS prev_mean_k,
       mean_k - lag(mean_k) OVER w AS change
FROM moved WINDOW w AS (PARTITION BY iu_ac ORDER BY first_hour NULLS LAST, geo_point_2d)
"""

ZONE_RANK_STABILITY_SQL = _REPORT_CTE + """
, ranked AS (
  SELECT c_qu, strftime(date_trunc('week', CAST(substr(t_1h, 1, 10) AS DATE)), '%Y-%m-%d') AS week_start,
         row_number() OVER (PARTITION BY t_1h ORDER BY k DESC, c_qu, c_ar, geom) AS rnk
  FROM report
)
SELECT c_qu, week_start, count(*) AS n_hours, count(*) FILTER (rnk <= 5) AS n_top,
       count(*) FILTER (rnk <= 5) / count(*) AS top_share
FROM ranked GROUP BY ALL
"""
