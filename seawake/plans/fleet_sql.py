"""Reference SQL (DuckDB dialect) for the stored-table jobs, used to test them.

Each constant is one SELECT over the tables registered as views under their own
names; the stored ``timestamp`` is compared as text throughout.
"""

_LATEST = """latest AS (
  SELECT t.* FROM ais_tracking t
  JOIN (SELECT mmsi, max(timestamp) AS ts FROM ais_tracking GROUP BY mmsi) m
    ON t.mmsi = m.mmsi AND t.timestamp = m.ts
)"""
_DATA = "mmsi, ship_name, ship_category, latitude, longitude, sog, cog, heading, timestamp"
_ALL = "id, " + _DATA
# Cell lower edge: degrees / 2 truncated toward zero, times 2.
_CELL = "CAST(trunc({x} / 2.0) AS INT) * 2"
_LABEL = """CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
  AND CAST(substr(timestamp, 12, 2) AS INT) < 24 AND CAST(substr(timestamp, 15, 2) AS INT) < 60
  AND (length(timestamp) = 16 OR CAST(substr(timestamp, 18, 2) AS INT) < 60)
  AND TRY_CAST(substr(timestamp, 1, 10) AS DATE) IS NOT NULL
  THEN substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 2) || ':'
       || CAST(CAST(substr(timestamp, 15, 2) AS INT) // 10 * 10 AS VARCHAR) || ':00' END"""
_VALID_TIME = """CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND CAST(substr(timestamp, 12, 2) AS INT) < 24 AND CAST(substr(timestamp, 15, 2) AS INT) < 60
  AND CAST(substr(timestamp, 18, 2) AS INT) < 60 THEN TRY_CAST(timestamp AS TIMESTAMP) END"""
_REPORT_DATE = """CASE WHEN regexp_full_match(substr(timestamp, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(substr(timestamp, 1, 10) AS DATE) END"""
_OUT = "(latitude < 12 OR latitude > 28 OR longitude < 50 OR longitude > 65)"
_CANONICAL = "regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"

LATEST_POSITIONS_SQL = f"WITH {_LATEST} SELECT {_ALL} FROM latest"
FILTER_MMSI_SQL = f"SELECT {_ALL} FROM ais_tracking WHERE mmsi = 770104217"
FILTER_CATEGORY_SQL = "SELECT id, mmsi, ship_category FROM ais_tracking WHERE lower(ship_category) = 'tanker'"
FILTER_CATEGORIES_SQL = ("SELECT id, mmsi, ship_category FROM ais_tracking "
                         "WHERE lower(ship_category) IN ('cargo', 'tanker')")
ACTIVE_SHIPS_SQL = f"WITH {_LATEST} SELECT {_DATA} FROM latest"
SEARCH_VESSELS_SQL = (f"WITH {_LATEST} SELECT {_DATA} FROM latest "
                      "WHERE coalesce(contains(lower(ship_name), 'pilot'), false) "
                      "OR contains(CAST(mmsi AS VARCHAR), 'pilot')")
SHIP_HISTORY_SQL = ("SELECT latitude, longitude, timestamp, sog, cog, heading FROM ais_tracking "
                    "WHERE mmsi = 770104217")
VESSEL_EXISTS_SQL = """SELECT w.mmsi, EXISTS (SELECT 1 FROM ais_tracking t WHERE t.mmsi = w.mmsi) AS known
FROM (SELECT DISTINCT mmsi FROM vessel_watchlist WHERE mmsi IS NOT NULL) w"""
WATCHLIST_LATEST_POSITIONS_SQL = f"""WITH {_LATEST}
SELECT w.entry_id, w.list_name, w.mmsi, l.mmsi IS NOT NULL AS known, l.ship_category,
       l.latitude, l.longitude, l.timestamp
FROM vessel_watchlist w LEFT JOIN latest l ON l.mmsi = w.mmsi"""
SAMPLE_ROWS_SQL = ("SELECT id, mmsi, ship_name, ship_category, latitude, longitude, timestamp "
                   "FROM ais_tracking ORDER BY mmsi, timestamp, id LIMIT 5")
TRACKING_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM ais_tracking"
VESSEL_COUNT_BY_TYPE_SQL = ("SELECT ship_category, count(DISTINCT mmsi) AS vessels "
                            "FROM ais_tracking GROUP BY ship_category")
AVG_SPEED_BY_TYPE_SQL = ("SELECT ship_category, round(avg(sog), 2) AS avg_speed FROM ais_tracking "
                         "WHERE sog IS NOT NULL GROUP BY ship_category")
OVERALL_STATS_SQL = ("SELECT count(DISTINCT mmsi) AS total_active_ships, "
                     "round(avg(sog), 2) AS average_speed_overall FROM ais_tracking")
DENSITY_GRID_SQL = f"""WITH {_LATEST}
SELECT {_CELL.format(x='latitude')} AS lat_min, {_CELL.format(x='latitude')} + 2 AS lat_max,
       {_CELL.format(x='longitude')} AS lon_min, {_CELL.format(x='longitude')} + 2 AS lon_max,
       count(*) AS count
FROM latest GROUP BY ALL"""
CATEGORY_DENSITY_GRID_SQL = f"""WITH {_LATEST}
SELECT ship_category, {_CELL.format(x='latitude')} AS lat_min, {_CELL.format(x='longitude')} AS lon_min,
       count(*) AS count
FROM latest GROUP BY ALL"""
TRAFFIC_TREND_SQL = f"SELECT {_LABEL} AS time, count(*) AS count FROM ais_tracking GROUP BY ALL"
DENSITY_HEATMAP_SQL = """WITH cells AS (
  SELECT floor(latitude / 0.5) * 0.5 AS lat_min, floor(longitude / 0.5) * 0.5 AS lon_min, count(*) AS reports
  FROM ais_tracking GROUP BY ALL)
SELECT lat_min, lon_min, reports, reports / max(reports) OVER () AS weight FROM cells"""
TOP_VESSELS_BY_REPORTS_SQL = """WITH per AS (
  SELECT ship_category, mmsi, count(*) AS reports FROM ais_tracking GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ship_category ORDER BY reports DESC, mmsi) AS rank FROM per)
SELECT ship_category, CAST(rank AS INT) AS rank, mmsi, reports FROM ranked WHERE rank <= 3"""
REPORTS_PER_AREA_SQL = """SELECT a.area_id, a.area_name, count(t.mmsi) AS reports, count(DISTINCT t.mmsi) AS vessels
FROM sea_areas a LEFT JOIN ais_tracking t
  ON t.latitude BETWEEN a.lat_min AND a.lat_max AND t.longitude BETWEEN a.lon_min AND a.lon_max
GROUP BY a.area_id, a.area_name"""
ROWS_PER_REPORT_DATE_SQL = f"""SELECT {_REPORT_DATE} AS report_date, count(*) AS rows,
       count(DISTINCT mmsi) AS vessels FROM ais_tracking GROUP BY ALL"""
VESSEL_DAILY_SUMMARY_SQL = f"""WITH v AS (SELECT *, {_VALID_TIME} AS t FROM ais_tracking)
SELECT mmsi, CAST(t AS DATE) AS day, count(*) AS reports, min(timestamp) AS first_time,
       max(timestamp) AS last_time, avg(sog) AS mean_sog
FROM v WHERE t IS NOT NULL GROUP BY ALL"""
HOURLY_CELL_TRAFFIC_SQL = f"""WITH v AS (SELECT *, {_VALID_TIME} AS t FROM ais_tracking)
SELECT date_trunc('hour', t) AS hour, {_CELL.format(x='latitude')} AS lat_min,
       {_CELL.format(x='longitude')} AS lon_min, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM v WHERE t IS NOT NULL GROUP BY ALL"""
CHECK_BOUNDS_SQL = f"SELECT id, mmsi, latitude, longitude FROM ais_tracking WHERE {_OUT}"
CHECK_UNIQUE_KEY_SQL = ("SELECT mmsi, timestamp, count(*) AS cnt FROM ais_tracking "
                        "GROUP BY mmsi, timestamp HAVING count(*) > 1")
CHECK_TIME_FORMAT_SQL = f"SELECT id, timestamp FROM ais_tracking WHERE NOT {_CANONICAL}"
CHECK_CATEGORIES_SQL = ("SELECT DISTINCT ship_category, ship_category IN ('Fishing', 'Cargo', 'Tanker', 'Other') "
                        "AS valid FROM ais_tracking")
VERIFY_TRACKING_SQL = f"""WITH c AS (
  SELECT 'non_empty' AS "check", CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS violations FROM ais_tracking
  UNION ALL SELECT 'bounds', count(*) FILTER (WHERE {_OUT}) FROM ais_tracking
  UNION ALL SELECT 'unique_key', count(*) FROM ({CHECK_UNIQUE_KEY_SQL})
  UNION ALL SELECT 'time_format', count(*) FILTER (WHERE NOT {_CANONICAL}) FROM ais_tracking
  UNION ALL SELECT 'categories', count(*) FILTER (WHERE NOT valid) FROM ({CHECK_CATEGORIES_SQL}))
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c
UNION ALL SELECT 'all', CAST(sum(violations) AS BIGINT), sum(violations) = 0 FROM c"""
