-- Reference result of neighbour_temperature_check, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
avg_hour AS (
  SELECT station_id,
    (min({'o': ts, 'v': latitude}) FILTER (WHERE latitude IS NOT NULL)).v AS latitude,
    (min({'o': ts, 'v': longitude}) FILTER (WHERE longitude IS NOT NULL)).v AS longitude,
    avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
    to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start,
    to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600 + 3600) AS window_end
  FROM obs GROUP BY station_id, floor(epoch_us(ts) / 3600000000)
),
pos AS (
  SELECT station_id,
    radians((min({'o': ts, 'v': latitude}) FILTER (WHERE latitude IS NOT NULL)).v) AS lat,
    radians((min({'o': ts, 'v': longitude}) FILTER (WHERE longitude IS NOT NULL)).v) AS lon
  FROM obs WHERE station_id IS NOT NULL GROUP BY station_id
),
pairs AS (
  SELECT a.station_id AS own, b.station_id AS other FROM pos a JOIN pos b ON a.station_id <> b.station_id
  WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 300
)
SELECT x.station_id, x.window_start AS hour_start, x.avg_temperature, count(*) AS neighbours,
  avg(y.avg_temperature) AS neighbour_temperature, x.avg_temperature - avg(y.avg_temperature) AS difference
FROM avg_hour x JOIN pairs ON own = x.station_id
JOIN avg_hour y ON y.station_id = other AND y.window_start = x.window_start
WHERE x.avg_temperature IS NOT NULL AND y.avg_temperature IS NOT NULL
GROUP BY x.station_id, x.window_start, x.avg_temperature
