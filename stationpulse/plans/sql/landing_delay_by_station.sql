-- Reference result of landing_delay_by_station, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
d AS (SELECT station_id, (epoch_us(landed_at) - epoch_us(ts)) / 1000000.0 AS delay FROM obs)
SELECT station_id, count(*) AS readings, avg(delay) AS avg_delay_seconds, min(delay) AS min_delay_seconds,
  max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay > 3600) AS late_readings,
  count(*) FILTER (WHERE delay < 0) AS ahead_readings
FROM d GROUP BY station_id
