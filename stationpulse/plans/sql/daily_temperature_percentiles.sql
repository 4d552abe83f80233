-- Reference result of daily_temperature_percentiles, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
g AS (SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n, list_sort(list(temperature)) AS arr
      FROM obs WHERE temperature IS NOT NULL GROUP BY ALL)
SELECT station_id, day, n AS readings,
  arr[greatest(1, CAST(ceil(0.05 * n) AS BIGINT))] AS p05,
  arr[greatest(1, CAST(ceil(0.5 * n) AS BIGINT))] AS p50,
  arr[greatest(1, CAST(ceil(0.95 * n) AS BIGINT))] AS p95
FROM g
