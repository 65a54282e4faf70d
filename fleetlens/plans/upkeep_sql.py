"""Reference SQL (DuckDB dialect) for the jobs of :mod:`fleetlens.plans.upkeep`, built from whole tables at once."""

from fleetlens.plans.reference_sql import (DECODE_MESSAGES, DENSITY_CELLS, DISTRICT_GEOJSON_PARSE, NEW_EDGES_AND_FLAGS, SHAPES, SPATIAL, POINTS)

SNAPSHOT_COUNTS_INCREMENT = f"""WITH {SPATIAL}
SELECT batch_id, name, count(*) FILTER (created_at < '2024-04-10') AS old_count, count(*) AS new_count
FROM inside JOIN pts USING (rk) GROUP BY ALL HAVING count(*) FILTER (created_at >= '2024-04-10') > 0
"""

_VERSIONS = f"""{SHAPES},
steps AS (
  SELECT *, lag(geometry) OVER w AS before, row_number() OVER w AS k
  FROM (SELECT name, CAST(NULL AS TIMESTAMP) AS valid_from, g AS geometry FROM districts LEFT JOIN shapes USING (name)
        UNION ALL
        SELECT name, fetched_at, arg_max(geometry, position) FROM ({DISTRICT_GEOJSON_PARSE}) WHERE geometry IS NOT NULL GROUP BY name, fetched_at)
  WINDOW w AS (PARTITION BY name ORDER BY valid_from NULLS FIRST)),
versions AS (
  SELECT name, CAST(row_number() OVER w AS INT) AS version, valid_from, lead(valid_from) OVER w AS valid_to, geometry
  FROM steps WHERE k = 1 OR geometry IS DISTINCT FROM before WINDOW w AS (PARTITION BY name ORDER BY valid_from NULLS FIRST)),
new_rings AS (SELECT name || '|' || version AS name, unnest(flatten(geometry)) AS r FROM versions WHERE geometry IS NOT NULL),
{NEW_EDGES_AND_FLAGS}"""

_VALID = "(valid_from IS NULL OR made_at >= valid_from) AND (valid_to IS NULL OR made_at < valid_to)"

DISTRICT_OUTLINE_HISTORY = f"""WITH {POINTS}, {_VERSIONS},
made AS (SELECT name, created_at AS made_at FROM new_inside JOIN pts USING (rk))
SELECT v.name, v.version, v.valid_from, v.valid_to, v.geometry, count(m.made_at) AS observations
FROM versions v LEFT JOIN made m ON m.name = v.name || '|' || v.version AND {_VALID} GROUP BY ALL
"""

STREAM_REFRESHED_DISTRICTS = f"""WITH
pts AS (SELECT row_number() OVER () AS rk, batch_id, timezone('UTC', broker_ts) AS made_at, lon, lat
        FROM ({DECODE_MESSAGES.replace("feed_messages", "topic_history")}) JOIN topic_history USING (partition_id, msg_offset)
        WHERE batch_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL), {_VERSIONS}
SELECT batch_id, v.name, count(*) AS count
FROM new_inside i JOIN pts USING (rk) JOIN versions v ON i.name = v.name || '|' || v.version WHERE {_VALID} GROUP BY ALL
"""

HEATMAP_LEVELS = f"""WITH {POINTS},
cells AS (SELECT CAST(level AS INT) AS level, CAST(floor(lon * 2 ** level) AS BIGINT) AS cx, CAST(floor(lat * 2 ** level) AS BIGINT) AS cy, count(*) AS n
          FROM pts, range(11) l(level) WHERE lon IS NOT NULL GROUP BY ALL),
{DENSITY_CELLS}
SELECT level, cx + dx AS cell_x, cy + dy AS cell_y, CAST(sum(n) FILTER (dx = 0 AND dy = 0) AS BIGINT) AS own, CAST(sum(n * w) AS BIGINT) AS weight
FROM cells, offs GROUP BY level, cx + dx, cy + dy
"""
HEATMAP_LEVELS = f"SELECT level, cell_x, cell_y, coalesce(own, 0) AS points, weight FROM ({HEATMAP_LEVELS})"

HOTSPOT_REGIONS = f"""WITH RECURSIVE {POINTS},
cells AS (SELECT CAST(floor(lon * 256) AS BIGINT) AS x, CAST(floor(lat * 256) AS BIGINT) AS y, count(*) AS n, sum(lon) AS lon, sum(lat) AS lat
          FROM pts WHERE lon IS NOT NULL GROUP BY 1, 2),
dense AS (SELECT * FROM cells WHERE n * (SELECT count(*) FROM cells) >= 4 * (SELECT sum(n) FROM cells)),
reach AS (SELECT x, y, x AS rx, y AS ry FROM dense
          UNION SELECT d.x, d.y, r.rx, r.ry FROM reach r JOIN dense d ON abs(d.x - r.x) <= 1 AND abs(d.y - r.y) <= 1),
named AS (SELECT x, y, min((rx, ry)) AS c FROM reach GROUP BY x, y)
SELECT c[1] AS cell_x, c[2] AS cell_y, count(*) AS cells, CAST(sum(n) AS BIGINT) AS points, sum(lon) / sum(n) AS lon, sum(lat) / sum(n) AS lat
FROM named JOIN dense USING (x, y) GROUP BY c
"""

BY_QUERY = {
    "snapshot_counts_increment": SNAPSHOT_COUNTS_INCREMENT,
    "district_outline_history": DISTRICT_OUTLINE_HISTORY,
    "stream_refreshed_districts": STREAM_REFRESHED_DISTRICTS,
    "heatmap_levels": HEATMAP_LEVELS,
    "hotspot_regions": HOTSPOT_REGIONS,
}
