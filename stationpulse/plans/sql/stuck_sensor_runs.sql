-- Reference result of stuck_sensor_runs, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
pts AS (SELECT station_id, ts, CASE WHEN min(temperature) = max(temperature) THEN min(temperature) ELSE avg(temperature) END AS temperature FROM obs WHERE temperature IS NOT NULL GROUP BY station_id, ts),
f AS (SELECT *, CASE WHEN lag(temperature) OVER w IS NULL OR lag(temperature) OVER w IS DISTINCT FROM temperature THEN 1 ELSE 0 END AS s
      FROM pts WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
g AS (SELECT *, sum(s) OVER (PARTITION BY station_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT station_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS points, min(temperature) AS temperature
FROM g GROUP BY station_id, run
HAVING count(*) >= 6 AND epoch_us(max(ts)) - epoch_us(min(ts)) >= 3600000000
