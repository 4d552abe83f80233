-- Reference result of averages_feed, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
avg_min AS (
  SELECT station_id,
    (min({'o': ts, 'v': latitude}) FILTER (WHERE latitude IS NOT NULL)).v AS latitude,
    (min({'o': ts, 'v': longitude}) FILTER (WHERE longitude IS NOT NULL)).v AS longitude,
    avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
    to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start,
    to_timestamp(floor(epoch_us(ts) / 60000000) * 60 + 60) AS window_end
  FROM obs GROUP BY station_id, floor(epoch_us(ts) / 60000000)
)
SELECT * FROM avg_min
ORDER BY window_start DESC, station_id ASC NULLS LAST
