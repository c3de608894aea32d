"""Reference SQL (DuckDB dialect) for the cleaning jobs, used to test them.

Each constant is one SELECT over the tables registered as views under their own
names. The SQL restates the cleaning rules independently of the DataFrame code:
the time layouts, the header-then-body fallback, the row rules in order, exact
and keyed deduplication, and the type-code categories.
"""

# Calendar fields to a timestamp, or null when a field is out of range.
_MAKE = ("CASE WHEN CAST({h} AS INT) < 24 AND CAST({mi} AS INT) < 60 AND CAST({s} AS INT) < 60 "
         "THEN TRY_CAST({y} || '-' || {mo} || '-' || {d} || ' ' || {h} || ':' || {mi} || ':' || {s} "
         "AS TIMESTAMP) END")

_ISO_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9]| \+0000 UTC)?"
_ISO_HAS_TIME = "regexp_full_match(substr(t, 11, 2), '[T ][0-9]')"
_ISO_LOCAL = _MAKE.format(
    y="substr(t, 1, 4)", mo="substr(t, 6, 2)", d="substr(t, 9, 2)",
    h=f"CASE WHEN {_ISO_HAS_TIME} THEN substr(t, 12, 2) ELSE '00' END",
    mi=f"CASE WHEN {_ISO_HAS_TIME} THEN substr(t, 15, 2) ELSE '00' END",
    s=f"CASE WHEN {_ISO_HAS_TIME} AND substr(t, 17, 1) = ':' THEN substr(t, 18, 2) ELSE '00' END")
_ISO_OFFSET_MINUTES = (
    "CASE WHEN length(t) > 10 AND regexp_full_match(right(t, 6), '[+-][0-9]{2}:[0-9]{2}') THEN "
    "(CASE WHEN substr(right(t, 6), 1, 1) = '-' THEN -1 ELSE 1 END) * "
    "(CAST(substr(right(t, 6), 2, 2) AS INT) * 60 + CAST(substr(right(t, 6), 5, 2) AS INT)) ELSE 0 END")
_SLASH_TIME = dict(h="substr(t, 12, 2)", mi="substr(t, 15, 2)", s="substr(t, 18, 2)")

# Mixed-layout time text ``t`` to a UTC timestamp (month-first reading of AA/BB/YYYY first).
PARSE_TIME_SQL = f"""CASE
  WHEN regexp_full_match(t, '[0-9]+') THEN
    CASE WHEN length(ltrim(t, '0')) <= 10 AND CAST(t AS HUGEINT) <= 9223372036
         THEN make_timestamp(CAST(t AS BIGINT) * 1000000) END
  WHEN regexp_full_match(t, '{_ISO_SHAPE}') THEN
    ({_ISO_LOCAL}) - to_minutes(CAST({_ISO_OFFSET_MINUTES} AS BIGINT))
  WHEN regexp_full_match(t, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN
    {_MAKE.format(y="substr(t, 1, 4)", mo="substr(t, 6, 2)", d="substr(t, 9, 2)", **_SLASH_TIME)}
  WHEN regexp_full_match(t, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN
    coalesce({_MAKE.format(y="substr(t, 7, 4)", mo="substr(t, 1, 2)", d="substr(t, 4, 2)", **_SLASH_TIME)},
             {_MAKE.format(y="substr(t, 7, 4)", mo="substr(t, 4, 2)", d="substr(t, 1, 2)", **_SLASH_TIME)})
END"""

# Type code text ``c`` to its category.
CATEGORY_SQL = """CASE
  WHEN regexp_full_match(c, '\\s*[+-]?[0-9]+\\s*') THEN
    CASE WHEN length(ltrim(regexp_replace(trim(c, ' \t\n\r\f' || chr(11)), '^[+-]', ''), '0')) > 3 THEN 'Other'
         WHEN CAST(trim(c, ' \t\n\r\f' || chr(11)) AS INT) = 30 THEN 'Fishing'
         WHEN CAST(trim(c, ' \t\n\r\f' || chr(11)) AS INT) BETWEEN 70 AND 79 THEN 'Cargo'
         WHEN CAST(trim(c, ' \t\n\r\f' || chr(11)) AS INT) BETWEEN 80 AND 89 THEN 'Tanker'
         ELSE 'Other' END
  ELSE 'Other'
END"""

POSITIONS_CTE = """positions AS (
  SELECT seq, batch_file, received_at,
    CASE WHEN MetaData.MMSI IS NULL OR MetaData.MMSI = 0 THEN Message.PositionReport.Mmsi ELSE MetaData.MMSI END AS mmsi,
    MetaData.ShipName AS ship_name,
    CASE WHEN MetaData.latitude IS NULL OR MetaData.latitude = 0 THEN Message.PositionReport.Latitude ELSE MetaData.latitude END AS latitude,
    CASE WHEN MetaData.longitude IS NULL OR MetaData.longitude = 0 THEN Message.PositionReport.Longitude ELSE MetaData.longitude END AS longitude,
    Message.PositionReport.Sog AS sog, Message.PositionReport.Cog AS cog,
    Message.PositionReport.TrueHeading AS heading, MetaData.time_utc AS time_text
  FROM ais_messages WHERE MessageType = 'PositionReport'
)"""

STATIC_CTE = """static AS (
  SELECT seq, batch_file, MetaData.MMSI AS mmsi, Message.ShipStaticData.Type AS type_code
  FROM ais_messages
  WHERE MessageType = 'ShipStaticData' AND MetaData.MMSI IS NOT NULL AND MetaData.MMSI <> 0
    AND Message.ShipStaticData.Type IS NOT NULL
)"""

NORMALIZED_CTE = f"""normalized AS (
  SELECT p.*, ({PARSE_TIME_SQL}) AS report_time
  FROM (SELECT *, time_text AS t FROM positions) p
)"""


def _cleaning_ctes(batch: str) -> str:
    """Cleaning CTEs; ``batch`` is the per-batch grouping prefix ('' or 'batch_file, ')."""
    join_batch = "AND r.batch_file = n.batch_file" if batch else ""
    return f"""WITH {POSITIONS_CTE},
{STATIC_CTE},
registry AS (SELECT {batch}mmsi, arg_max(type_code, seq) AS type_code FROM static GROUP BY ALL),
{NORMALIZED_CTE},
tagged AS (
  SELECT n.*, r.type_code, strftime(n.report_time, '%Y-%m-%d %H:%M:%S') AS timestamp,
    CASE WHEN n.report_time IS NULL THEN 'bad_time'
         WHEN n.latitude IS NULL OR n.longitude IS NULL OR isnan(n.latitude) OR isnan(n.longitude) THEN 'missing_coordinate'
         WHEN NOT (n.latitude BETWEEN 12 AND 28 AND n.longitude BETWEEN 50 AND 65) THEN 'out_of_bounds'
    END AS reason
  FROM normalized n LEFT JOIN registry r ON r.mmsi = n.mmsi {join_batch}
),
exact AS (
  SELECT {batch}mmsi, ship_name, type_code, latitude, longitude, sog, cog, heading, timestamp,
         min(seq) AS seq, count(*) AS copies
  FROM tagged WHERE reason IS NULL GROUP BY ALL
),
keyed AS (
  SELECT {batch}mmsi, timestamp, min(seq) AS seq, count(*) AS variants, sum(copies) AS reports
  FROM exact GROUP BY ALL
),
kept AS (
  SELECT e.*, k.variants, k.reports, ({CATEGORY_SQL}) AS ship_category
  FROM (SELECT *, type_code AS c FROM exact) e JOIN keyed k ON e.seq = k.seq
)"""


CLEAN_ENVELOPES_SQL = _cleaning_ctes("") + """
SELECT seq, mmsi, ship_name, ship_category, latitude, longitude, sog, cog, heading, timestamp FROM kept"""

NORMALIZE_TIMESTAMPS_SQL = f"""WITH {POSITIONS_CTE}, {NORMALIZED_CTE}
SELECT seq, time_text, report_time FROM normalized"""

EXTRACT_POSITIONS_SQL = f"""WITH {POSITIONS_CTE}
SELECT seq, mmsi, ship_name, latitude, longitude, sog, cog, heading, time_text FROM positions"""

DROP_BAD_TIMESTAMPS_SQL = _cleaning_ctes("") + """
SELECT seq, mmsi, timestamp FROM tagged WHERE report_time IS NOT NULL"""

DROP_MISSING_COORDS_SQL = _cleaning_ctes("") + """
SELECT seq, latitude, longitude FROM tagged
WHERE report_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)"""

FILTER_BBOX_SQL = _cleaning_ctes("") + """
SELECT t.seq, t.latitude, t.longitude FROM tagged t JOIN sea_areas a ON a.area_id = 1
WHERE t.report_time IS NOT NULL AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL
  AND NOT isnan(t.latitude) AND NOT isnan(t.longitude)
  AND t.latitude BETWEEN a.lat_min AND a.lat_max AND t.longitude BETWEEN a.lon_min AND a.lon_max"""

TYPE_REGISTRY_SQL = f"""WITH {STATIC_CTE}
SELECT mmsi, arg_max(type_code, seq) AS type_code FROM static GROUP BY mmsi"""

EXTRACT_STATIC_TYPES_SQL = f"""WITH {STATIC_CTE}
SELECT seq, mmsi, type_code FROM static"""

ATTACH_SHIP_TYPE_SQL = _cleaning_ctes("") + """
SELECT seq, mmsi, type_code FROM tagged"""

SHIP_CATEGORY_CODES_SQL = f"""WITH codes AS (
  SELECT Message.ShipStaticData.Type AS c FROM ais_messages
  UNION SELECT ship_type_code AS c FROM flat_reports
)
SELECT c AS type_code, ({CATEGORY_SQL}) AS ship_category FROM codes"""

DROP_EXACT_DUPLICATES_SQL = _cleaning_ctes("") + """
SELECT seq, mmsi, ship_name, type_code, latitude, longitude, sog, cog, heading, timestamp FROM exact"""

DROP_KEY_DUPLICATES_SQL = _cleaning_ctes("") + """
SELECT seq, mmsi, timestamp FROM keyed"""

_FUNNEL_SELECT = """
  count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE reason = 'missing_coordinate') AS missing_coordinate,
  count(*) FILTER (WHERE reason = 'out_of_bounds') AS out_of_bounds"""

CLEANING_FUNNEL_SQL = _cleaning_ctes("") + f""",
reasons AS (SELECT {_FUNNEL_SELECT} FROM tagged),
dedup AS (SELECT sum(reports - variants) AS exact_duplicate, sum(variants - 1) AS key_duplicate,
                 count(*) AS kept FROM kept),
msgs AS (SELECT count(*) AS messages, count(*) FILTER (WHERE MessageType = 'PositionReport') AS position_reports
         FROM ais_messages)
SELECT messages, position_reports, bad_time, missing_coordinate, out_of_bounds,
       CAST(coalesce(exact_duplicate, 0) AS BIGINT) AS exact_duplicate,
       CAST(coalesce(key_duplicate, 0) AS BIGINT) AS key_duplicate, kept,
       position_reports - kept AS dropped
FROM msgs, reasons, dedup"""

CLEANING_FUNNEL_BY_FILE_SQL = _cleaning_ctes("batch_file, ") + f""",
reasons AS (SELECT batch_file, {_FUNNEL_SELECT} FROM tagged GROUP BY batch_file),
dedup AS (SELECT batch_file, sum(reports - variants) AS exact_duplicate, sum(variants - 1) AS key_duplicate,
                 count(*) AS kept, bool_or(mmsi IS NULL) AS rejected FROM kept GROUP BY batch_file),
msgs AS (SELECT batch_file, count(*) AS messages,
                count(*) FILTER (WHERE MessageType = 'PositionReport') AS position_reports
         FROM ais_messages GROUP BY batch_file)
SELECT m.batch_file, messages, position_reports, coalesce(bad_time, 0) AS bad_time,
       coalesce(missing_coordinate, 0) AS missing_coordinate, coalesce(out_of_bounds, 0) AS out_of_bounds,
       CAST(coalesce(exact_duplicate, 0) AS BIGINT) AS exact_duplicate,
       CAST(coalesce(key_duplicate, 0) AS BIGINT) AS key_duplicate, coalesce(kept, 0) AS kept,
       coalesce(rejected, false) AS rejected
FROM msgs m LEFT JOIN reasons r USING (batch_file) LEFT JOIN dedup d USING (batch_file)"""

CATEGORY_SUMMARY_SQL = _cleaning_ctes("") + """
SELECT ship_category, count(*) AS reports FROM kept GROUP BY ship_category"""

TANKER_POSITIONS_NOW_SQL = _cleaning_ctes("") + """,
latest AS (SELECT mmsi, max(timestamp) AS timestamp FROM kept WHERE mmsi IS NOT NULL GROUP BY mmsi)
SELECT k.mmsi, ship_name, ship_category, latitude, longitude, sog, cog, heading, k.timestamp
FROM kept k JOIN latest l ON k.mmsi = l.mmsi AND k.timestamp = l.timestamp
WHERE ship_category = 'Tanker'"""

ROUTE_MESSAGES_SQL = """SELECT MessageType AS message_type, count(*) AS messages,
  coalesce(MessageType IN ('PositionReport', 'ShipStaticData'), false) AS routed
FROM ais_messages GROUP BY MessageType"""

KEY_COLLISION_REPORT_SQL = _cleaning_ctes("") + """
SELECT mmsi, timestamp, count(*) AS reports, min(seq) AS kept_seq,
       count(DISTINCT (latitude, longitude)) AS positions
FROM exact GROUP BY mmsi, timestamp HAVING count(*) > 1"""

LATE_REPORT_AUDIT_SQL = _cleaning_ctes("batch_file, ") + """,
late AS (
  SELECT k.batch_file,
         CAST(trunc((epoch_us(p.received_at) - epoch_us(CAST(k.timestamp AS TIMESTAMP))) / 1000000) AS BIGINT) AS lateness
  FROM kept k JOIN positions p ON p.seq = k.seq
)
SELECT batch_file, count(*) AS kept, count(*) FILTER (WHERE lateness > 3600) AS late_1h,
       count(*) FILTER (WHERE lateness > 86400) AS late_1d, max(lateness) AS max_lateness
FROM late GROUP BY batch_file"""

VESSEL_NAME_VARIANTS_SQL = f"""WITH {POSITIONS_CTE},
names AS (SELECT DISTINCT mmsi, ship_name FROM positions WHERE mmsi IS NOT NULL AND ship_name IS NOT NULL)
SELECT mmsi, count(*) AS variants, list_sort(list(ship_name)) AS names
FROM names GROUP BY mmsi HAVING count(*) > 1"""

ENFORCE_REQUIRED_FIELDS_SQL = _cleaning_ctes("") + """
SELECT 'mmsi' AS column_name, count(*) FILTER (WHERE mmsi IS NULL) AS nulls FROM kept
UNION ALL SELECT 'ship_category', count(*) FILTER (WHERE ship_category IS NULL) FROM kept
UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM kept
UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM kept
UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM kept"""

ASSIGN_ROW_IDS_SQL = _cleaning_ctes("") + """
SELECT seq, (SELECT max(id) FROM ais_tracking) + row_number() OVER (ORDER BY seq) AS id
FROM kept WHERE mmsi IS NOT NULL"""

UPSERT_TRACKING_SQL = _cleaning_ctes("") + """,
batch AS (SELECT * FROM kept WHERE mmsi IS NOT NULL)
SELECT mmsi, ship_name, ship_category, latitude, longitude, sog, cog, heading, timestamp, false AS from_batch
FROM ais_tracking t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.mmsi = t.mmsi AND b.timestamp = t.timestamp)
UNION ALL
SELECT mmsi, ship_name, ship_category, latitude, longitude, sog, cog, heading, timestamp, true FROM batch"""
