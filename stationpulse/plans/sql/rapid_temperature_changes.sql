-- Reference result of rapid_temperature_changes, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
pts AS (SELECT station_id, ts, avg(temperature) AS temperature FROM obs WHERE temperature IS NOT NULL GROUP BY station_id, ts),
p AS (SELECT station_id, lag(ts) OVER w AS prev_ts, ts, lag(temperature) OVER w AS prev_temperature, temperature
      FROM pts WINDOW w AS (PARTITION BY station_id ORDER BY ts))
SELECT station_id, prev_ts, ts AS "timestamp", prev_temperature, temperature, temperature - prev_temperature AS change
FROM p WHERE prev_ts IS NOT NULL AND epoch_us(ts) - epoch_us(prev_ts) <= 3600000000
  AND abs(temperature - prev_temperature) >= 10
