r"""Reference SQL (DuckDB, tables as views under their names) for the delivery
and impression reports. Written row by row, without the pre-counting and
rollups of the DataFrame code, so the two can be compared.
"""

from __future__ import annotations

_BAND_DIGITS = r"regexp_extract(age, '^\s*(-?)(\d+)', 2)"
_BAND_SIGN = r"regexp_extract(age, '^\s*(-?)(\d+)', 1)"
_BAND_SIG = f"ltrim({_BAND_DIGITS}, '0')"

AGE_BAND_SQL = f"""CASE
  WHEN age IS NULL OR {_BAND_DIGITS} = '' THEN ''
  WHEN {_BAND_SIGN} = '-' AND {_BAND_SIG} <> '' THEN ''
  WHEN length({_BAND_SIG}) > 2 THEN 'grp_51_above'
  WHEN CAST(COALESCE(NULLIF({_BAND_SIG}, ''), '0') AS INTEGER) >= 51 THEN 'grp_51_above'
  WHEN CAST(COALESCE(NULLIF({_BAND_SIG}, ''), '0') AS INTEGER) >= 31 THEN 'grp_31_50'
  ELSE 'grp_10_30' END"""

_IP_OK = r"regexp_full_match(ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')"

IP_NUMBER_SQL = f"""CASE WHEN {_IP_OK}
   AND CAST(string_split(ip, '.')[1] AS BIGINT) <= 255 AND CAST(string_split(ip, '.')[2] AS BIGINT) <= 255
   AND CAST(string_split(ip, '.')[3] AS BIGINT) <= 255 AND CAST(string_split(ip, '.')[4] AS BIGINT) <= 255
  THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
     + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END"""

# Common table expressions: booked pairs, located rows and hits.
HITS_CTE = f"""
WITH pairs AS (
  SELECT campaign_name, e.name AS state, SUM(COALESCE(e.impression_booked, 0)) AS booked
  FROM (SELECT campaign_name, unnest(states) AS e FROM bookings) GROUP BY 1, 2
), numbered AS (
  SELECT *, {IP_NUMBER_SQL} AS ipn FROM impressions
), blocked AS (
  SELECT n.ts, n.ip, n.campaign_name, n.advertiser, n.age, n.segment, n.gender,
         b.region_code, b.city, b.lat, b.lon
  FROM numbered n JOIN ip_blocks b ON n.ipn BETWEEN b.ip_start AND b.ip_end
), located AS (
  SELECT x.ts, x.ip, x.campaign_name, x.advertiser, x.age, x.segment, x.gender,
         x.region_code, r.state_name AS state, x.city, x.lat, x.lon
  FROM blocked x JOIN region_names r ON r.region_code = x.region_code
  WHERE r.state_name <> '' AND x.lat IS NOT NULL
), hits AS (
  SELECT l.ts, l.ip, l.campaign_name, l.advertiser, l.age, {AGE_BAND_SQL} AS age_band, l.segment, l.gender,
         l.region_code, l.state, l.city, l.lat, l.lon
  FROM located l
  WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.campaign_name = l.campaign_name AND p.state = l.state AND p.booked > 0)
), campaign_booked AS (
  SELECT campaign_name, SUM(COALESCE(e.impression_booked, 0)) AS booked
  FROM (SELECT campaign_name, unnest(states) AS e FROM bookings) GROUP BY 1
), state_booked AS (
  SELECT e.name AS state, SUM(COALESCE(e.impression_booked, 0)) AS booked
  FROM (SELECT unnest(states) AS e FROM bookings) GROUP BY 1
)
"""

_COUNTERS = """CAST(COUNT(*) AS BIGINT) AS served,
  CAST(SUM(CASE WHEN gender = 'Male' THEN 1 ELSE 0 END) AS BIGINT) AS male,
  CAST(SUM(CASE WHEN gender = 'Female' THEN 1 ELSE 0 END) AS BIGINT) AS female,
  CAST(SUM(CASE WHEN age_band = 'grp_10_30' THEN 1 ELSE 0 END) AS BIGINT) AS age_10_30,
  CAST(SUM(CASE WHEN age_band = 'grp_31_50' THEN 1 ELSE 0 END) AS BIGINT) AS age_31_50,
  CAST(SUM(CASE WHEN age_band = 'grp_51_above' THEN 1 ELSE 0 END) AS BIGINT) AS age_51_above,
  CAST(SUM(CASE WHEN segment = 'Business' THEN 1 ELSE 0 END) AS BIGINT) AS business,
  CAST(SUM(CASE WHEN segment = 'Politics' THEN 1 ELSE 0 END) AS BIGINT) AS politics,
  CAST(SUM(CASE WHEN segment = 'News' THEN 1 ELSE 0 END) AS BIGINT) AS news"""

# The location of the hit with the smallest address, NULL coordinates included.
_LOC = "arg_min({'lat': lat, 'lon': lon}, ip).lat AS lat, arg_min({'lat': lat, 'lon': lon}, ip).lon AS lon"
_COUNTER_NAMES = "served, male, female, age_10_30, age_31_50, age_51_above, business, politics, news"

LOCATED_IMPRESSIONS_SQL = HITS_CTE + "SELECT * FROM located"

ON_TARGET_IMPRESSIONS_SQL = HITS_CTE + "SELECT * FROM hits"

STATES_REACHED_SQL = HITS_CTE + "SELECT DISTINCT state FROM hits"

AUDIENCE_BREAKDOWN_SQL = HITS_CTE + f"SELECT advertiser, {_COUNTERS} FROM hits GROUP BY advertiser"

CAMPAIGN_DELIVERY_SQL = HITS_CTE + f"""
SELECT g.campaign_name, {_COUNTER_NAMES}, CAST(COALESCE(b.booked, 0) AS BIGINT) AS booked, lat, lon
FROM (SELECT campaign_name, {_COUNTERS}, {_LOC} FROM hits GROUP BY campaign_name) g
LEFT JOIN campaign_booked b ON b.campaign_name = g.campaign_name
"""

STATE_CAMPAIGN_DELIVERY_SQL = HITS_CTE + f"""
SELECT g.state, g.campaign_name, {_COUNTER_NAMES}, CAST(COALESCE(p.booked, 0) AS BIGINT) AS booked, lat, lon
FROM (SELECT state, campaign_name, {_COUNTERS}, {_LOC} FROM hits GROUP BY state, campaign_name) g
LEFT JOIN pairs p ON p.campaign_name = g.campaign_name AND p.state = g.state
"""

CITY_CAMPAIGN_DELIVERY_SQL = HITS_CTE + f"""
SELECT state, city, campaign_name, {_COUNTERS}, {_LOC} FROM hits GROUP BY state, city, campaign_name
"""

_STATE_DELIVERY_BODY = f"""
SELECT s.state, s.served, CAST(COALESCE(sb.booked, 0) AS BIGINT) AS booked,
       CAST(bs.booked_served AS BIGINT) AS booked_served, s.lat, s.lon
FROM (SELECT state, CAST(COUNT(*) AS BIGINT) AS served, {_LOC}
      FROM hits GROUP BY state) s
LEFT JOIN state_booked sb ON sb.state = s.state
LEFT JOIN (SELECT sc.state, SUM(p.booked) AS booked_served
           FROM (SELECT DISTINCT state, campaign_name FROM hits) sc
           JOIN pairs p ON p.campaign_name = sc.campaign_name AND p.state = sc.state GROUP BY sc.state) bs
  ON bs.state = s.state
"""

STATE_DELIVERY_SQL = HITS_CTE + _STATE_DELIVERY_BODY

_UNSERVED_BODY = """
SELECT sb.state, CAST(0 AS BIGINT) AS served, CAST(sb.booked AS BIGINT) AS booked FROM state_booked sb
WHERE sb.state IS NULL OR sb.state NOT IN (SELECT state FROM hits)
"""

UNSERVED_STATES_SQL = HITS_CTE + _UNSERVED_BODY

_COVERAGE_BODY = f"""
SELECT * FROM ({_STATE_DELIVERY_BODY})
UNION ALL
SELECT state, served, booked, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM ({_UNSERVED_BODY})
"""

STATE_COVERAGE_SQL = HITS_CTE + _COVERAGE_BODY

_DENSITY = """CAST((CASE WHEN served > 10 THEN 1 ELSE 0 END) + (CASE WHEN served > 20 THEN 1 ELSE 0 END)
  + (CASE WHEN served > 50 THEN 1 ELSE 0 END) + (CASE WHEN served > 100 THEN 1 ELSE 0 END)
  + (CASE WHEN served > 200 THEN 1 ELSE 0 END) + (CASE WHEN served > 500 THEN 1 ELSE 0 END)
  + (CASE WHEN served > 1000 THEN 1 ELSE 0 END) AS INTEGER)"""

STATE_DENSITY_CLASSES_SQL = HITS_CTE + f"SELECT state, served, {_DENSITY} AS density_class FROM ({_COVERAGE_BODY})"

STATE_FEATURES_SQL = HITS_CTE + f"""
SELECT c.state, c.served, c.booked, {_DENSITY.replace('served', 'c.served')} AS density_class,
       s.geometry.type AS geometry_type, s.geometry.coordinates AS coordinates
FROM ({_COVERAGE_BODY}) c JOIN region_shapes s ON s.properties.name = c.state
"""

DELIVERY_TOTALS_SQL = HITS_CTE + """
SELECT CAST(COALESCE(SUM(served), 0) AS BIGINT) AS served, CAST(COALESCE(SUM(booked), 0) AS BIGINT) AS booked,
       CASE WHEN COALESCE(SUM(served), 0) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(booked), 0) AS DOUBLE) / SUM(served) END AS booked_per_served
FROM (SELECT g.campaign_name, g.served, COALESCE(b.booked, 0) AS booked
      FROM (SELECT campaign_name, COUNT(*) AS served FROM hits GROUP BY 1) g
      LEFT JOIN campaign_booked b ON b.campaign_name = g.campaign_name)
"""

CITY_AUDIENCE_TOTALS_SQL = HITS_CTE + """
SELECT state, city, CAST(COUNT(*) AS BIGINT) AS served,
  CAST(SUM(CASE WHEN gender IN ('Male', 'Female') THEN 1 ELSE 0 END) AS BIGINT) AS gender_total,
  CAST(SUM(CASE WHEN age_band <> '' THEN 1 ELSE 0 END) AS BIGINT) AS age_total,
  CAST(SUM(CASE WHEN segment IN ('Business', 'Politics', 'News') THEN 1 ELSE 0 END) AS BIGINT) AS segment_total
FROM hits GROUP BY state, city
"""

STATE_AUDIENCE_SHARE_SQL = HITS_CTE + """
, vals(dimension, value, col) AS (VALUES ('gender', 'Male', 'gender'), ('gender', 'Female', 'gender'),
   ('age', 'grp_10_30', 'age_band'), ('age', 'grp_31_50', 'age_band'), ('age', 'grp_51_above', 'age_band'),
   ('segment', 'Business', 'segment'), ('segment', 'Politics', 'segment'), ('segment', 'News', 'segment'))
, st AS (SELECT DISTINCT state FROM hits)
, bk AS (SELECT sc.state, SUM(p.booked) AS booked
         FROM (SELECT DISTINCT state, campaign_name FROM hits) sc
         JOIN pairs p ON p.campaign_name = sc.campaign_name AND p.state = sc.state GROUP BY 1)
SELECT st.state, v.dimension, v.value,
  CAST((SELECT COUNT(*) FROM hits h WHERE h.state = st.state AND
        CASE v.col WHEN 'gender' THEN h.gender WHEN 'age_band' THEN h.age_band ELSE h.segment END = v.value) AS BIGINT) AS served,
  CAST(bk.booked AS BIGINT) AS booked,
  CAST((SELECT COUNT(*) FROM hits h WHERE h.state = st.state AND
        CASE v.col WHEN 'gender' THEN h.gender WHEN 'age_band' THEN h.age_band ELSE h.segment END = v.value) AS DOUBLE)
    / NULLIF(bk.booked, 0) AS share
FROM st CROSS JOIN vals v LEFT JOIN bk ON bk.state = st.state
"""

STATE_EXTENT_SQL = HITS_CTE + f"""
SELECT state, min(lat) - 0.8 * (max(lat) - min(lat)) AS south, min(lon) - 0.8 * (max(lon) - min(lon)) AS west,
       max(lat) + 0.8 * (max(lat) - min(lat)) AS north, max(lon) + 0.8 * (max(lon) - min(lon)) AS east
FROM (SELECT state, city, campaign_name, {_LOC}
      FROM hits GROUP BY state, city, campaign_name)
GROUP BY state
"""

CAMPAIGN_MATRIX_GEO_SQL = HITS_CTE + """
, camps AS (SELECT campaign_name, COUNT(*) AS served FROM hits GROUP BY 1)
, sts AS (SELECT DISTINCT state FROM hits)
SELECT 'booked' AS series, c.campaign_name, CAST(COALESCE(b.booked, 0) AS BIGINT) AS value
FROM camps c LEFT JOIN campaign_booked b ON b.campaign_name = c.campaign_name
UNION ALL
SELECT s.state, c.campaign_name,
       CAST((SELECT COUNT(*) FROM hits h WHERE h.state = s.state AND h.campaign_name = c.campaign_name) AS BIGINT)
FROM sts s CROSS JOIN camps c
"""

_ADVERTISER_PICK = """
, pick AS (SELECT advertiser FROM impressions WHERE advertiser IS NOT NULL GROUP BY 1
           ORDER BY COUNT(*) DESC, advertiser ASC LIMIT 1)
, rng AS (SELECT date_trunc('day', min(ts)) AS s, date_trunc('day', min(ts)) + INTERVAL 3 DAY AS e FROM impressions)
, ahits AS (SELECT h.* FROM hits h, pick, rng WHERE h.advertiser = pick.advertiser AND h.ts >= rng.s AND h.ts < rng.e)
"""

ADVERTISER_DELIVERY_SQL = HITS_CTE + _ADVERTISER_PICK + f"""
SELECT g.campaign_name, {_COUNTER_NAMES}, CAST(COALESCE(b.booked, 0) AS BIGINT) AS booked, lat, lon
FROM (SELECT campaign_name, {_COUNTERS}, {_LOC} FROM ahits GROUP BY campaign_name) g
LEFT JOIN campaign_booked b ON b.campaign_name = g.campaign_name
"""

IMPRESSION_COUNTS_SQL = """
SELECT ip, campaign_name, advertiser, age, segment, gender, CAST(COUNT(*) AS BIGINT) AS rows
FROM impressions GROUP BY ALL
"""

IP_POINTS_SQL = f"""
SELECT i.ip, b.lat, b.lon, i.count FROM
  (SELECT ip, {IP_NUMBER_SQL} AS ipn, CAST(COUNT(*) AS BIGINT) AS count FROM impressions GROUP BY ip) i
LEFT JOIN ip_blocks b ON i.ipn BETWEEN b.ip_start AND b.ip_end
"""

FIRST_POINTS_PER_CAMPAIGN_SQL = f"""
WITH points AS (
  SELECT i.campaign_name, i.ip, b.lat, b.lon, i.count FROM
    (SELECT campaign_name, ip, {IP_NUMBER_SQL} AS ipn, CAST(COUNT(*) AS BIGINT) AS count
     FROM impressions WHERE campaign_name IS NOT NULL GROUP BY campaign_name, ip) i
  JOIN ip_blocks b ON i.ipn BETWEEN b.ip_start AND b.ip_end
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY campaign_name ORDER BY ip) AS rk FROM points
)
SELECT campaign_name, ip, lat, lon, count,
       CAST(SUM(count) OVER (PARTITION BY campaign_name) AS BIGINT) AS kept_total
FROM ranked WHERE rk <= 4
"""

FLATTEN_BOOKINGS_SQL = """
SELECT campaign_name, e.name AS state, e.impression_booked AS booked
FROM (SELECT campaign_name, unnest(states) AS e FROM bookings)
"""

BOOKED_BY_CAMPAIGN_SQL = """
SELECT campaign_name,
       CAST(COALESCE(SUM(list_sum(list_transform(states, lambda x: COALESCE(x.impression_booked, 0)))), 0) AS BIGINT) AS booked
FROM bookings GROUP BY campaign_name
"""

BOOKED_BY_STATE_SQL = """
SELECT e.name AS state, CAST(SUM(COALESCE(e.impression_booked, 0)) AS BIGINT) AS booked
FROM (SELECT unnest(states) AS e FROM bookings) GROUP BY 1
"""

AGE_BAND_COUNTS_SQL = f"SELECT {AGE_BAND_SQL} AS age_band, CAST(COUNT(*) AS BIGINT) AS impressions FROM impressions GROUP BY 1"

CAMPAIGNS_SEEN_SQL = "SELECT DISTINCT campaign_name FROM impressions WHERE campaign_name IS NOT NULL"

ROLLUP_CAMPAIGN_SERVED_SQL = """
SELECT timestamp, event.campaignname AS campaignname, CAST(COALESCE(SUM(event.rows), 0) AS BIGINT) AS served,
       CAST(COUNT(*) AS BIGINT) AS groups
FROM impression_rollups GROUP BY 1, 2
"""

READ_GROUPED_COUNTS_SQL = """
SELECT timestamp, event.campaignname AS campaignname, event.segment AS segment, event.age AS age,
       event.gender AS gender, event.advertiser AS advertiser, event.rows AS rows, event.ip AS ip
FROM impression_rollups
"""

IMPRESSION_HOURLY_ROLLUP_SQL = """
SELECT 'v1' AS version, time_bucket(INTERVAL 1 HOUR, ts) AS timestamp,
       {'campaignname': campaign_name, 'segment': segment, 'age': age, 'gender': gender,
        'advertiser': advertiser, 'rows': CAST(COUNT(*) AS BIGINT), 'ip': ip} AS event
FROM impressions GROUP BY time_bucket(INTERVAL 1 HOUR, ts), campaign_name, segment, age, gender, advertiser, ip
"""

IMPRESSION_DROP_REASONS_SQL = f"""
WITH pairs AS (
  SELECT campaign_name, e.name AS state, SUM(COALESCE(e.impression_booked, 0)) AS booked
  FROM (SELECT campaign_name, unnest(states) AS e FROM bookings) GROUP BY 1, 2
), numbered AS (
  SELECT campaign_name, ip, {IP_NUMBER_SQL} AS ipn FROM impressions
), looked AS (
  SELECT n.campaign_name, n.ipn, b.ip_start, b.lat, r.state_name AS state
  FROM numbered n LEFT JOIN ip_blocks b ON n.ipn BETWEEN b.ip_start AND b.ip_end
  LEFT JOIN region_names r ON r.region_code = b.region_code
)
SELECT l.campaign_name,
  CASE WHEN l.ipn IS NULL THEN 'bad_ip' WHEN l.ip_start IS NULL THEN 'no_block'
       WHEN l.state IS NULL OR l.state = '' THEN 'no_state' WHEN l.lat IS NULL THEN 'no_lat'
       WHEN COALESCE(p.booked, 0) <= 0 THEN 'off_target' ELSE 'hit' END AS reason,
  CAST(COUNT(*) AS BIGINT) AS impressions
FROM looked l LEFT JOIN pairs p ON p.campaign_name = l.campaign_name AND p.state = l.state
GROUP BY 1, 2
"""

READ_REGION_SHAPES_SQL = """
SELECT id, properties.name AS name, geometry.type AS geometry_type, geometry.coordinates AS coordinates
FROM region_shapes
"""

WRITE_FEATURE_COLLECTION_SQL = HITS_CTE + f"""
SELECT c.state AS id, c.served, c.booked,
       CASE WHEN COUNT(DISTINCT s.geometry.coordinates) > 1 THEN 'MultiPolygon'
            ELSE any_value(s.geometry.type) FILTER (s.geometry.coordinates IS NOT NULL) END AS geometry_type
FROM ({_COVERAGE_BODY}) c JOIN region_shapes s ON s.properties.name = c.state
GROUP BY ALL
"""

BOOKING_FILL_SQL = HITS_CTE + """
SELECT p.campaign_name, p.state, CAST(p.booked AS BIGINT) AS booked, CAST(COALESCE(h.served, 0) AS BIGINT) AS served,
       CAST(greatest(p.booked - COALESCE(h.served, 0), 0) AS BIGINT) AS remaining,
       CAST(COALESCE(h.served, 0) AS DOUBLE) / p.booked AS fill_rate
FROM pairs p
LEFT JOIN (SELECT campaign_name, state, COUNT(*) AS served FROM hits GROUP BY 1, 2) h
  ON h.campaign_name = p.campaign_name AND h.state = p.state
WHERE p.booked > 0
"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = """
WITH seen AS (SELECT DISTINCT campaign_name AS c, ip FROM impressions WHERE campaign_name IS NOT NULL AND ip IS NOT NULL),
reach AS (SELECT c, count(*) AS n FROM seen GROUP BY c)
SELECT a.c AS campaign_a, b.c AS campaign_b, ra.n AS reach_a, rb.n AS reach_b, count(*) AS shared,
       count(*) / CAST(least(ra.n, rb.n) AS DOUBLE) AS overlap
FROM seen a JOIN seen b ON a.ip = b.ip AND a.c < b.c JOIN reach ra ON ra.c = a.c JOIN reach rb ON rb.c = b.c
GROUP BY 1, 2, 3, 4
"""

CAMPAIGN_FREQUENCY_SQL = """
WITH counts AS (
  SELECT campaign_name, ip, count(*) AS n FROM impressions WHERE campaign_name IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2),
times AS (SELECT campaign_name, n AS times, count(*) AS viewers FROM counts GROUP BY 1, 2)
SELECT t.campaign_name, t.times, t.viewers,
       CAST((SELECT COALESCE(sum(c.n - t.times), 0) FROM counts c WHERE c.campaign_name = t.campaign_name AND c.n > t.times) AS BIGINT) AS over_cap
FROM times t
"""

VIEWER_BURSTS_SQL = """
WITH starts AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip) AS impressions,
         count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS peak
  FROM impressions WHERE ip IS NOT NULL),
ranked AS (SELECT *, rank() OVER (PARTITION BY ip ORDER BY peak DESC, ts) AS place FROM starts)
SELECT DISTINCT ip, impressions, peak, ts AS peak_start FROM ranked WHERE place = 1
"""

BILLABLE_IMPRESSIONS_SQL = HITS_CTE + """, numbered_hits AS (
  SELECT campaign_name, state, ts, row_number() OVER (PARTITION BY campaign_name, state ORDER BY ts) AS place FROM hits
)
SELECT h.campaign_name, h.state, CAST(h.ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(any_value(p.booked) AS BIGINT) AS booked,
       count(*) AS served, count(*) FILTER (h.place <= p.booked) AS billable, count(*) FILTER (h.place > p.booked) AS over_delivered
FROM numbered_hits h JOIN pairs p ON p.campaign_name = h.campaign_name AND p.state = h.state
GROUP BY 1, 2, 3
"""
