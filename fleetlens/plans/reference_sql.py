"""Reference SQL (DuckDB dialect) stating what several batch queries return.

The tables are registered as views under their stored names (``taxi_points``,
``districts``, ``feed_messages``). The spatial statements test points
against every district edge with a range join on latitude and no grid, so
they share no code path with the grid index of :mod:`fleetlens.operators.spatial`.
Instants are compared in UTC.
"""

_POINT_RE = r"'^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$'"

# Observation rows with parsed coordinates (both null unless both parse) and a row key.
POINTS = f"""
pts AS (
  SELECT row_number() OVER () AS rk, id, batch_id, timezone('UTC', created_at) AS created_at,
         CASE WHEN lat0 IS NOT NULL THEN lon0 END AS lon,
         CASE WHEN lon0 IS NOT NULL THEN lat0 END AS lat
  FROM (SELECT *, TRY_CAST(regexp_extract(location, {_POINT_RE}, 1) AS DOUBLE) AS lon0,
                  TRY_CAST(regexp_extract(location, {_POINT_RE}, 2) AS DOUBLE) AS lat0
        FROM taxi_points))"""

_NEWEST = "(SELECT batch_id FROM taxi_points ORDER BY created_at DESC, batch_id DESC LIMIT 1)"

# District edges from the WKT rings and, per (point, district), the ray-crossing
# count and whether the point lies on an edge.
_EDGES_AND_FLAGS = r""",
rings AS (
  SELECT name, string_split(ring, ',') AS vs
  FROM (SELECT name, unnest(regexp_extract_all(location, '\(([^()]+)\)', 1)) AS ring
        FROM districts WHERE location IS NOT NULL)),
pairs AS (
  SELECT name, string_split(trim(vs[i]), ' ') AS a, string_split(trim(vs[i + 1]), ' ') AS b
  FROM (SELECT name, vs, unnest(range(1, len(vs))) AS i FROM rings)),
edges AS (
  SELECT name, x1, y1, x2, y2, least(x1, x2) AS xmin, greatest(x1, x2) AS xmax,
         least(y1, y2) AS ymin, greatest(y1, y2) AS ymax
  FROM (SELECT name, CAST(a[1] AS DOUBLE) AS x1, CAST(a[2] AS DOUBLE) AS y1,
               CAST(b[1] AS DOUBLE) AS x2, CAST(b[2] AS DOUBLE) AS y2 FROM pairs)),
flags AS (
  SELECT p.rk, e.name,
         bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (p.lon - e.x1) * (e.y2 - e.y1) = 0
                 AND p.lon BETWEEN e.xmin AND e.xmax) AS on_edge,
         sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
                   AND (((e.x2 - e.x1) * (p.lat - e.y1) - (p.lon - e.x1) * (e.y2 - e.y1) > 0) = (e.y2 > e.y1))
                  THEN 1 ELSE 0 END) AS n
  FROM pts p JOIN edges e ON p.lat >= e.ymin AND p.lat <= e.ymax
  GROUP BY p.rk, e.name),
inside AS (SELECT rk, name FROM flags WHERE NOT on_edge AND n % 2 = 1),
covered AS (SELECT rk, name FROM flags WHERE on_edge OR n % 2 = 1)
"""

SPATIAL = POINTS + _EDGES_AND_FLAGS

# The CTE tail above, for statements that define their own ``pts(rk, lon, lat, ...)``.
POINT_DISTRICT_CTES = _EDGES_AND_FLAGS

NEWEST_SNAPSHOT_ID = """
SELECT batch_id, timezone('UTC', created_at) AS created_at
FROM taxi_points ORDER BY created_at DESC, batch_id DESC LIMIT 1
"""

LATEST_SNAPSHOT = f"""WITH {POINTS}
SELECT id, batch_id, created_at, lon, lat FROM pts WHERE batch_id IN {_NEWEST}
"""

DISTINCT_SNAPSHOTS = """
SELECT DISTINCT batch_id, timezone('UTC', created_at) AS created_at FROM taxi_points
"""

POINT_COORDINATES = f"""WITH {POINTS}
SELECT id, batch_id, created_at, lon, lat FROM pts
"""

BBOX_FILTER = f"""WITH {POINTS}
SELECT id, lon, lat FROM pts
WHERE lon BETWEEN 103.51461 AND 104.162353 AND lat BETWEEN 1.099306 AND 1.587878
"""

TAXI_BY_TIME = f"""WITH {POINTS}
SELECT id, batch_id AS b_id, created_at, lon, lat FROM pts
WHERE created_at >= TIMESTAMP '2024-04-29 23:59:00' AND created_at < TIMESTAMP '2024-04-30 00:00:00'
"""

SNAPSHOT_CALENDAR = """
SELECT batch_id, created_at, CAST(dayofweek(local) + 1 AS INTEGER) AS dow,
       CAST(hour(local) * 100 + minute(local) AS INTEGER) AS time
FROM (SELECT DISTINCT batch_id, timezone('UTC', created_at) AS created_at,
             timezone('UTC', created_at) + INTERVAL 8 HOUR AS local FROM taxi_points)
"""

SNAPSHOT_TIME_LABELS = """
SELECT batch_id, created_at, strftime(local, '%H%M - %d/%m/%Y') AS label,
       CAST(hour(local) * 60 + minute(local) AS INTEGER) AS minute_index,
       lpad(CAST(hour(local) AS VARCHAR), 2, '0') || ':' || lpad(CAST(minute(local) AS VARCHAR), 2, '0')
         AS minute_label,
       CAST(local AS DATE) AS local_date, CAST(local AS DATE) - 1 AS yesterday
FROM (SELECT DISTINCT batch_id, timezone('UTC', created_at) AS created_at,
             timezone('UTC', created_at) + INTERVAL 8 HOUR AS local FROM taxi_points)
"""

# Weights of the smoothing kernel by offset.
DENSITY_CELLS = """offs AS (SELECT dx, dy, 3 - greatest(abs(dx), abs(dy)) AS w
         FROM range(-2, 3) a(dx), range(-2, 3) b(dy))"""

DENSITY_HEATMAP = f"""WITH {POINTS},
cells AS (SELECT CAST(floor(lon * 256) AS BIGINT) AS cx, CAST(floor(lat * 256) AS BIGINT) AS cy, count(*) AS n
          FROM pts WHERE lon IS NOT NULL GROUP BY 1, 2),
{DENSITY_CELLS}
SELECT cx + dx AS cell_x, cy + dy AS cell_y, CAST(sum(n * w) AS BIGINT) AS weight
FROM cells, offs GROUP BY 1, 2 HAVING sum(n * w) > 0
"""

JOIN_CONTAINS = f"""WITH {SPATIAL}
SELECT p.id, i.name FROM inside i JOIN pts p USING (rk)
"""

JOIN_COVERS = f"""WITH {SPATIAL}
SELECT p.id, c.name FROM covered c JOIN pts p USING (rk)
"""

UNMATCHED_POINTS = f"""WITH {SPATIAL}
SELECT id, batch_id, lon, lat FROM pts
WHERE lon IS NOT NULL AND rk NOT IN (SELECT rk FROM covered)
"""

DISTRICT_TAXI_AVAILABILITY = f"""WITH {SPATIAL}
SELECT i.name AS district, count(*) AS taxi_count
FROM inside i JOIN pts p USING (rk) WHERE p.batch_id IN {_NEWEST}
GROUP BY i.name ORDER BY taxi_count DESC, district
"""

DISTRICT_COUNTS_REFRESH = f"""WITH {SPATIAL}
SELECT district, taxi_count, created_at, CAST(dayofweek(created_at) + 1 AS INTEGER) AS dow,
       strftime(created_at, '%H:%M:%S') AS time
FROM (SELECT c.name AS district, count(*) AS taxi_count, max(p.created_at) AS created_at
      FROM covered c JOIN pts p USING (rk) WHERE p.batch_id IN {_NEWEST} GROUP BY c.name)
ORDER BY taxi_count DESC, district
"""

SNAPSHOT_DISTRICT_COUNTS = f"""WITH {SPATIAL}
SELECT p.batch_id, i.name, count(*) AS count FROM inside i JOIN pts p USING (rk) GROUP BY 1, 2
"""

SNAPSHOT_TIME_DISTRICT_COUNTS = f"""WITH {SPATIAL}
SELECT p.batch_id, p.created_at, i.name, count(*) AS count FROM inside i JOIN pts p USING (rk) GROUP BY 1, 2, 3
"""

WINDOWED_DISTRICT_COUNTS = f"""WITH {SPATIAL}
SELECT make_timestamp((epoch_us(p.created_at) // 15000000) * 15000000) AS window_start,
       make_timestamp((epoch_us(p.created_at) // 15000000) * 15000000 + 15000000) AS window_end,
       i.name, count(*) AS count
FROM inside i JOIN pts p USING (rk) GROUP BY 1, 2, 3
"""

DISTRICT_COUNTS_AT_MINUTE = f"""WITH {SPATIAL}
SELECT i.name AS district, count(*) AS taxi_count FROM inside i JOIN pts p USING (rk)
WHERE p.created_at >= TIMESTAMP '2024-04-29 23:59:00' AND p.created_at < TIMESTAMP '2024-04-30 00:00:00'
GROUP BY 1
"""

SNAPSHOT_SIZES = f"""WITH {SPATIAL},
cov AS (SELECT DISTINCT rk FROM covered)
SELECT batch_id, created_at, count(*) AS points, count(lon) AS located,
       count(CASE WHEN lon IS NOT NULL AND cov.rk IS NULL THEN 1 END) AS outside
FROM pts LEFT JOIN cov USING (rk) GROUP BY 1, 2
"""

DISTRICT_HOURLY_PROFILE = f"""WITH {SPATIAL},
slots AS (SELECT CAST(dayofweek(local) + 1 AS INTEGER) AS dow, CAST(hour(local) AS INTEGER) AS hour,
                 count(*) AS snapshots
          FROM (SELECT DISTINCT batch_id, created_at, created_at + INTERVAL 8 HOUR AS local FROM pts)
          GROUP BY 1, 2),
taxis AS (SELECT i.name, CAST(dayofweek(p.created_at + INTERVAL 8 HOUR) + 1 AS INTEGER) AS dow,
                 CAST(hour(p.created_at + INTERVAL 8 HOUR) AS INTEGER) AS hour, count(*) AS n
          FROM inside i JOIN pts p USING (rk) GROUP BY 1, 2, 3)
SELECT name, dow, hour, snapshots, n / snapshots AS avg_taxis FROM taxis JOIN slots USING (dow, hour)
"""

DECODE_MESSAGES = """
SELECT partition_id, msg_offset, CASE WHEN json_type(o, '$.b_id') = 'VARCHAR' THEN json_extract_string(o, '$.b_id') END AS batch_id,
       TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMP) AS created_at,
       CASE WHEN json_type(o, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(o, '$.lon') AS DOUBLE) END AS lon,
       CASE WHEN json_type(o, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(o, '$.lat') AS DOUBLE) END AS lat
FROM (SELECT partition_id, msg_offset, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
      FROM (SELECT partition_id, msg_offset, CASE WHEN json_valid(t) THEN t END AS j
            FROM (SELECT partition_id, msg_offset, decode(value) AS t FROM feed_messages
                  WHERE value IS NOT NULL)))
"""

TOPIC_REPLAY = """
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1) // 3000 AS epoch,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS o
    FROM topic_history)
SELECT epoch, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
       count(*) FILTER (json_type(o, '$.b_id') = 'VARCHAR'
                        AND TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMP) IS NOT NULL) AS landed
FROM numbered GROUP BY ALL
"""

PAGED_FEED_SCAN = """
WITH pages AS (
  SELECT poll_id, polled_at, page_skip,
         CASE WHEN json_type(j, '$.value') = 'ARRAY' THEN json_array_length(j, '$.value') ELSE 0 END AS n
  FROM (SELECT poll_id, polled_at, page_skip, CASE WHEN json_valid(body) THEN body END AS j
        FROM (SELECT DISTINCT poll_id, timezone('UTC', polled_at) AS polled_at, page_skip, body
              FROM feed_pages))),
polls AS (
  SELECT poll_id, min(polled_at) AS created_at, min(CASE WHEN n < 500 THEN page_skip END) AS first_short,
         coalesce(bool_or(page_skip >= 5000 AND n > 0), false) AS truncated
  FROM pages GROUP BY poll_id)
SELECT p.poll_id, p.created_at, CAST(count(g.page_skip) AS INTEGER) AS pages,
       CAST(coalesce(sum(g.n), 0) AS BIGINT) AS points, p.truncated
FROM polls p LEFT JOIN pages g
  ON g.poll_id = p.poll_id AND g.page_skip < 5000 AND (p.first_short IS NULL OR g.page_skip <= p.first_short)
GROUP BY p.poll_id, p.created_at, p.truncated
"""


# Decoded topic messages (as DECODE_MESSAGES) and the subsets the stream jobs use.
_MESSAGES = f"dm AS ({DECODE_MESSAGES})"
_VALID = "valid AS (SELECT * FROM dm WHERE batch_id IS NOT NULL AND created_at IS NOT NULL)"
_MESSAGE_POINTS = """
pts AS (SELECT row_number() OVER () AS rk, partition_id, msg_offset, created_at, lon, lat
        FROM dm WHERE lon IS NOT NULL AND lat IS NOT NULL)"""

STREAM_JOIN_DISTRICTS = f"""WITH {_MESSAGES}, {_MESSAGE_POINTS}{_EDGES_AND_FLAGS}
SELECT p.partition_id, p.msg_offset, i.name FROM inside i JOIN pts p USING (rk)
"""

STREAM_DISTRICT_COUNTS = f"""WITH {_MESSAGES}, {_MESSAGE_POINTS}{_EDGES_AND_FLAGS},
counted AS (SELECT p.created_at, i.name FROM inside i JOIN pts p USING (rk) WHERE p.created_at IS NOT NULL),
windows AS (SELECT make_timestamp((epoch_us(created_at) // 15000000) * 15000000) AS window_start,
                   make_timestamp((epoch_us(created_at) // 15000000) * 15000000 + 15000000) AS window_end,
                   name, count(*) AS count
            FROM counted GROUP BY 1, 2, 3)
SELECT * FROM windows
WHERE window_end <= (SELECT max(created_at) FROM counted) - INTERVAL 15 SECOND
"""

STREAM_TABLE_SINK = f"""WITH {_MESSAGES}, {_VALID}
SELECT partition_id, msg_offset, batch_id, created_at, lon, lat FROM valid
"""

STREAM_DEDUP_SNAPSHOTS = f"""WITH {_MESSAGES}, {_VALID}
SELECT partition_id, msg_offset, batch_id AS b_id, created_at, lon, lat
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY partition_id, msg_offset) AS r FROM valid)
WHERE r = 1
"""

STREAM_SNAPSHOT_CALENDAR = f"""WITH {_MESSAGES}, {_VALID}
SELECT batch_id, created_at, CAST(dayofweek(created_at + INTERVAL 8 HOUR) + 1 AS INTEGER) AS dow,
       CAST(hour(created_at + INTERVAL 8 HOUR) * 100 + minute(created_at + INTERVAL 8 HOUR) AS INTEGER) AS time
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY partition_id, msg_offset) AS r FROM valid)
WHERE r = 1
"""

LIVE_TAXI_STREAM = f"""WITH {_MESSAGES}, {_VALID},
held AS (SELECT *, (max({{'t': created_at, 'b': batch_id}}) OVER (ORDER BY partition_id, msg_offset)).b AS current FROM valid),
last AS (SELECT current AS newest FROM held ORDER BY partition_id DESC, msg_offset DESC LIMIT 1),
cut AS (SELECT partition_id AS cp, msg_offset AS co FROM held WHERE current <> (SELECT newest FROM last)
        ORDER BY partition_id DESC, msg_offset DESC LIMIT 1)
SELECT partition_id, msg_offset, batch_id AS b_id, created_at, lon, lat
FROM held LEFT JOIN cut ON true
WHERE batch_id = (SELECT newest FROM last) AND (cp IS NULL OR partition_id > cp OR (partition_id = cp AND msg_offset > co))
"""

LIVE_SNAPSHOT_ARRIVAL = f"""WITH {_MESSAGES},
kept AS (SELECT * FROM dm WHERE batch_id IS NOT NULL),
last AS (SELECT batch_id FROM kept ORDER BY partition_id DESC, msg_offset DESC LIMIT 1),
cut AS (SELECT partition_id AS cp, msg_offset AS co FROM kept WHERE batch_id <> (SELECT batch_id FROM last)
        ORDER BY partition_id DESC, msg_offset DESC LIMIT 1)
SELECT partition_id, msg_offset, batch_id AS b_id, created_at, lon, lat
FROM kept LEFT JOIN cut ON true
WHERE cp IS NULL OR partition_id > cp OR (partition_id = cp AND msg_offset > co)
"""

DISTRICT_FEED_SCAN = """
SELECT timezone('UTC', fetched_at) AS fetched_at, CAST(i AS INTEGER) AS position,
       json_extract_string(j, '$.SearchResults[' || i || '].pln_area_n') AS name,
       json_extract_string(j, '$.SearchResults[' || i || '].geojson') AS geojson
FROM (SELECT fetched_at, j, unnest(range(CAST(json_array_length(j, '$.SearchResults') AS BIGINT))) AS i
      FROM (SELECT fetched_at, CASE WHEN json_valid(body) THEN body END AS j FROM district_responses)
      WHERE json_type(j, '$.SearchResults') = 'ARRAY')
"""

DISTRICT_WKT_PARSE = r"""
SELECT name, g AS geometry,
       CAST(coalesce(list_sum(list_transform(g, lambda p: len(p))), 0) AS INTEGER) AS rings,
       list_min(list_transform(flatten(flatten(g)), lambda v: v[1])) AS min_lon,
       list_min(list_transform(flatten(flatten(g)), lambda v: v[2])) AS min_lat,
       list_max(list_transform(flatten(flatten(g)), lambda v: v[1])) AS max_lon,
       list_max(list_transform(flatten(flatten(g)), lambda v: v[2])) AS max_lat
FROM (SELECT name, CAST(translate(regexp_replace(regexp_replace(
          regexp_replace(trim(location), '^MULTIPOLYGON\s*', ''),
          '([-+0-9.eE]+)\s+([-+0-9.eE]+)', '[\1,\2]', 'g'), '\s+', '', 'g'), '()', '[]') AS DOUBLE[][][][]) AS g
      FROM districts)
"""

OBSERVATION_TABLE_BUILD = f"""WITH {POINTS}
SELECT id, batch_id, created_at, lon, lat, CAST(created_at AS DATE) AS day FROM pts
"""

POINTS_TO_WKT = """
SELECT poll_id, page_skip, CAST(i AS INTEGER) AS position,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL
            THEN 'POINT(' || CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR) || ')' END AS location
FROM (SELECT poll_id, page_skip, i,
             TRY_CAST(json_extract(j, '$.value[' || i || '].Longitude') AS DOUBLE) AS lon,
             TRY_CAST(json_extract(j, '$.value[' || i || '].Latitude') AS DOUBLE) AS lat
      FROM (SELECT poll_id, page_skip, j, unnest(range(CAST(json_array_length(j, '$.value') AS BIGINT))) AS i
            FROM (SELECT poll_id, page_skip, CASE WHEN json_valid(body) THEN body END AS j
                  FROM (SELECT DISTINCT poll_id, polled_at, page_skip, body FROM feed_pages))
            WHERE json_type(j, '$.value') = 'ARRAY'))
"""

DAILY_CSV_ARCHIVE = f"""WITH {POINTS}
SELECT id, strftime(created_at + INTERVAL 8 HOUR, '%y-%m-%d') AS file_date,
       batch_id || ',' || strftime(created_at, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(created_at) % 1000000 <> 0
               THEN '.' || lpad(CAST(epoch_us(created_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || ',' || coalesce(CAST(lon AS VARCHAR), 'null') || ',' || coalesce(CAST(lat AS VARCHAR), 'null') AS line
FROM pts
"""

MINUTE_BUCKETS = f"""WITH {POINTS}
SELECT strftime(local, '%H%M') AS hhmm, count(*) AS points,
       list({{'lon': lon, 'lat': lat}} ORDER BY lon, lat) AS positions
FROM (SELECT *, created_at + INTERVAL 8 HOUR AS local FROM pts WHERE lon IS NOT NULL)
WHERE CAST(local AS DATE) = DATE '2024-04-30'
GROUP BY 1
"""


def _kmeans(located: str, k: int, rounds: int) -> str:
    """CTEs unrolling Lloyd rounds over ``loc(rk, id, batch_id, lon, lat)``: seeds are the
    ``k`` smallest ids per batch id; ``a{rounds + 1}`` is the final assignment."""
    ctes = [located,
            f"""c0 AS (SELECT batch_id, CAST(rn - 1 AS INTEGER) AS cluster, lon, lat
       FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY id) AS rn FROM loc) WHERE rn <= {k})"""]
    for r in range(1, rounds + 2):
        ctes.append(f"""a{r} AS (
  SELECT rk, id, batch_id, lon, lat, cluster FROM (
    SELECT p.rk, p.id, p.batch_id, p.lon, p.lat, c.cluster,
           row_number() OVER (PARTITION BY p.rk ORDER BY (p.lon - c.lon) * (p.lon - c.lon)
                                                         + (p.lat - c.lat) * (p.lat - c.lat), c.cluster) AS o
    FROM loc p JOIN c{r - 1} c ON p.batch_id = c.batch_id) WHERE o = 1)""")
        if r <= rounds:
            ctes.append(f"c{r} AS (SELECT batch_id, cluster, avg(lon) AS lon, avg(lat) AS lat FROM a{r} "
                        f"GROUP BY batch_id, cluster)")
    return ",\n".join(ctes)


_LOCATED = f"""{POINTS},
loc AS (SELECT rk, id, batch_id, lon, lat FROM pts WHERE lon IS NOT NULL)"""

_LATEST_LOCATED = f"""{POINTS},
loc AS (SELECT rk, id, batch_id, lon, lat FROM pts WHERE lon IS NOT NULL AND batch_id IN {_NEWEST})"""

KMEANS_ASSIGN = f"""WITH {_kmeans(_LOCATED, 4, 5)}
SELECT id, batch_id, cluster FROM a6
"""

CLUSTER_SUMMARY = f"""WITH {_kmeans(_LOCATED, 4, 5)}
SELECT batch_id, cluster, avg(lon) AS lon, avg(lat) AS lat, count(*) AS count FROM a6 GROUP BY 1, 2
"""

LATEST_HOTSPOTS = f"""WITH {_kmeans(_LATEST_LOCATED, 2, 5)}
SELECT cluster, avg(lon) AS lon, avg(lat) AS lat, count(*) AS count FROM a6 GROUP BY 1
"""

DISTRICT_GEOJSON_PARSE = """
SELECT fetched_at, position, name,
       CASE WHEN json_type(g, '$.type') = 'VARCHAR' AND json_extract_string(g, '$.type') = 'MultiPolygon'
            THEN TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][][])
            WHEN json_type(g, '$.type') = 'VARCHAR' AND json_extract_string(g, '$.type') = 'Polygon'
            THEN [TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][])] END AS geometry
FROM (SELECT fetched_at, position, name, CASE WHEN json_valid(geojson) THEN geojson END AS g
      FROM (""" + DISTRICT_FEED_SCAN + """))
"""

SHAPES = r"""
shapes AS (
  SELECT name, CAST(translate(regexp_replace(regexp_replace(
           regexp_replace(trim(location), '^MULTIPOLYGON\s*', ''),
           '([-+0-9.eE]+)\s+([-+0-9.eE]+)', '[\1,\2]', 'g'), '\s+', '', 'g'), '()', '[]') AS DOUBLE[][][][]) AS g
  FROM districts WHERE location IS NOT NULL)"""

MAP_DISTRICTS = f"""WITH {SHAPES}
SELECT name,
       (list_min(list_transform(flatten(flatten(g)), lambda v: v[1]))
        + list_max(list_transform(flatten(flatten(g)), lambda v: v[1]))) / 2 AS center_lon,
       (list_min(list_transform(flatten(flatten(g)), lambda v: v[2]))
        + list_max(list_transform(flatten(flatten(g)), lambda v: v[2]))) / 2 AS center_lat,
       CAST(json_object('type', 'Feature', 'id', name,
                        'geometry', json_object('type', 'MultiPolygon', 'coordinates', g)) AS VARCHAR) AS feature
FROM shapes
"""

OBSERVATION_PUBLISH = f"""WITH {POINTS}
SELECT id, CAST(json_object('b_id', batch_id,
                            'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S')
                              || CASE WHEN epoch_us(created_at) % 1000000 <> 0
                                      THEN '.' || lpad(CAST(epoch_us(created_at) % 1000000 AS VARCHAR), 6, '0')
                                      ELSE '' END,
                            'lon', lon, 'lat', lat) AS VARCHAR) AS value
FROM pts
"""

DISTRICT_REFRESH = f"""WITH {SHAPES.replace("WHERE location IS NOT NULL", "")},
current AS (SELECT d.name, timezone('UTC', d.created_at) AS created_at, s.g AS geometry
            FROM districts d JOIN shapes s USING (name)),
entries AS (SELECT * FROM ({DISTRICT_GEOJSON_PARSE}) WHERE geometry IS NOT NULL),
latest AS (SELECT name, arg_max(geometry, (fetched_at, position)) AS new_geometry,
                  min(fetched_at) AS first_seen
           FROM entries GROUP BY name)
SELECT coalesce(c.name, l.name) AS name, coalesce(c.created_at, l.first_seen) AS created_at,
       coalesce(l.new_geometry, c.geometry) AS geometry
FROM current c FULL OUTER JOIN latest l ON c.name = l.name
"""

# The point tests of _EDGES_AND_FLAGS against the refreshed outlines.
_NEW_FLAGS = (_EDGES_AND_FLAGS[_EDGES_AND_FLAGS.index("flags AS"):].replace("flags", "new_flags")
              .replace("JOIN edges", "JOIN new_edges").replace("inside AS", "new_inside AS").replace("covered AS", "new_covered AS"))

# The same for outlines given as nested arrays in ``new_rings(name, r)``.
NEW_EDGES_AND_FLAGS = """new_edges AS (
  SELECT *, least(x1, x2) AS xmin, greatest(x1, x2) AS xmax, least(y1, y2) AS ymin, greatest(y1, y2) AS ymax
  FROM (SELECT name, e[1][1] AS x1, e[1][2] AS y1, e[2][1] AS x2, e[2][2] AS y2
        FROM (SELECT name, unnest(list_zip(r[1:len(r) - 1], r[2:])) AS e FROM new_rings))),
""" + _NEW_FLAGS

BOUNDARY_CHANGE_RECOUNT = f"""WITH {SPATIAL},
new_rings AS (SELECT name, unnest(flatten(geometry)) AS r FROM ({DISTRICT_REFRESH}) WHERE geometry IS NOT NULL),
{NEW_EDGES_AND_FLAGS},
o AS (SELECT batch_id, name, count(*) AS n FROM inside JOIN pts USING (rk) GROUP BY ALL),
c AS (SELECT batch_id, name, count(*) AS n FROM new_inside JOIN pts USING (rk) GROUP BY ALL)
SELECT batch_id, name, coalesce(o.n, 0) AS old_count, coalesce(c.n, 0) AS new_count
FROM o FULL JOIN c USING (batch_id, name) WHERE coalesce(o.n, 0) <> coalesce(c.n, 0)
"""

# Equal observations are numbered on each side and pair off by number.
TOPIC_TABLE_RECONCILE = f"""WITH {POINTS}, {_MESSAGES},
topic AS (
  SELECT batch_id, created_at, CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN [lon, lat] END AS place
  FROM dm WHERE batch_id IS NOT NULL AND created_at IS NOT NULL),
held AS (
  SELECT batch_id, created_at, CASE WHEN lon IS NOT NULL THEN [lon, lat] END AS place
  FROM pts WHERE created_at >= (SELECT min(created_at) FROM topic)),
a AS (SELECT *, row_number() OVER (PARTITION BY batch_id, created_at, place) AS n FROM held),
b AS (SELECT *, row_number() OVER (PARTITION BY batch_id, created_at, place) AS n FROM topic)
SELECT coalesce(a.batch_id, b.batch_id) AS batch_id, coalesce(a.created_at, b.created_at) AS created_at,
       count(a.n) AS table_points, count(b.n) AS topic_points,
       count(*) - count(b.n) AS only_table, count(*) - count(a.n) AS only_topic
FROM a FULL JOIN b ON a.batch_id = b.batch_id AND a.created_at = b.created_at AND a.n = b.n
                  AND coalesce(a.place, []) = coalesce(b.place, [])
GROUP BY 1, 2
"""

DISTRICT_CENTERS_GEOJSON = f"""WITH {SHAPES}
SELECT name, CAST(json_object('type', 'GeometryCollection', 'geometries', json_array(
         json_object('type', 'Point', 'coordinates', [
           (list_min(list_transform(flatten(flatten(g)), lambda v: v[1]))
            + list_max(list_transform(flatten(flatten(g)), lambda v: v[1]))) / 2,
           (list_min(list_transform(flatten(flatten(g)), lambda v: v[2]))
            + list_max(list_transform(flatten(flatten(g)), lambda v: v[2]))) / 2]),
         json_object('type', 'MultiPolygon', 'coordinates', g))) AS VARCHAR) AS geojson
FROM shapes
"""

SNAPSHOT_GEOJSON = f"""WITH {POINTS}
SELECT batch_id, created_at,
       CAST(json_object('type', 'FeatureCollection', 'features',
         coalesce(list(json_object('type', 'Feature',
                                   'geometry', json_object('type', 'Point', 'coordinates', [lon, lat]),
                                   'properties', json_object()) ORDER BY lon, lat)
                       FILTER (WHERE lon IS NOT NULL), [])) AS VARCHAR) AS geojson
FROM pts GROUP BY batch_id, created_at
"""

POLL_GAPS = """
SELECT previous_at, created_at, (epoch_us(created_at) - epoch_us(previous_at)) / 1000000 AS gap_seconds
FROM (SELECT created_at, lag(created_at) OVER (ORDER BY created_at) AS previous_at
      FROM (SELECT DISTINCT timezone('UTC', created_at) AS created_at FROM taxi_points))
WHERE previous_at IS NOT NULL AND (epoch_us(created_at) - epoch_us(previous_at)) / 1000000 > 90
"""

# Query name -> reference SQL, for the queries above.
BY_QUERY = {
    "newest_snapshot_id": NEWEST_SNAPSHOT_ID,
    "latest_snapshot": LATEST_SNAPSHOT,
    "distinct_snapshots": DISTINCT_SNAPSHOTS,
    "point_coordinates": POINT_COORDINATES,
    "bbox_filter": BBOX_FILTER,
    "taxi_by_time": TAXI_BY_TIME,
    "snapshot_calendar_refresh": SNAPSHOT_CALENDAR,
    "snapshot_time_labels": SNAPSHOT_TIME_LABELS,
    "density_heatmap": DENSITY_HEATMAP,
    "join_contains": JOIN_CONTAINS,
    "join_covers": JOIN_COVERS,
    "unmatched_points": UNMATCHED_POINTS,
    "district_taxi_availability": DISTRICT_TAXI_AVAILABILITY,
    "district_counts_refresh": DISTRICT_COUNTS_REFRESH,
    "snapshot_district_counts": SNAPSHOT_DISTRICT_COUNTS,
    "windowed_district_counts": WINDOWED_DISTRICT_COUNTS,
    "district_counts_at_minute": DISTRICT_COUNTS_AT_MINUTE,
    "snapshot_sizes": SNAPSHOT_SIZES,
    "district_hourly_profile": DISTRICT_HOURLY_PROFILE,
    "paged_feed_scan": PAGED_FEED_SCAN,
    "district_feed_scan": DISTRICT_FEED_SCAN,
    "district_wkt_parse": DISTRICT_WKT_PARSE,
    "observation_table_build": OBSERVATION_TABLE_BUILD,
    "points_to_wkt": POINTS_TO_WKT,
    "daily_csv_archive": DAILY_CSV_ARCHIVE,
    "minute_buckets": MINUTE_BUCKETS,
    "kmeans_assign": KMEANS_ASSIGN,
    "cluster_summary": CLUSTER_SUMMARY,
    "latest_hotspots": LATEST_HOTSPOTS,
    "district_geojson_parse": DISTRICT_GEOJSON_PARSE,
    "map_districts": MAP_DISTRICTS,
    "observation_publish": OBSERVATION_PUBLISH,
    "district_refresh": DISTRICT_REFRESH,
    "boundary_change_recount": BOUNDARY_CHANGE_RECOUNT,
    "topic_table_reconcile": TOPIC_TABLE_RECONCILE,
    "district_centers_geojson": DISTRICT_CENTERS_GEOJSON,
    "snapshot_geojson": SNAPSHOT_GEOJSON,
    "poll_gaps": POLL_GAPS,
    "snapshot_time_district_counts": SNAPSHOT_TIME_DISTRICT_COUNTS,
}
