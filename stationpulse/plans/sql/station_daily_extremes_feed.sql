-- Reference result of station_daily_extremes_feed, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
days AS (
  SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, station_id, temperature, ts,
    max(temperature) OVER d AS high, min(temperature) OVER d AS low
  FROM obs WHERE temperature IS NOT NULL WINDOW d AS (PARTITION BY (ts AT TIME ZONE 'UTC')::DATE, station_id)
)
SELECT day, station_id, high AS high_temperature, min(ts) FILTER (WHERE temperature = high) AS high_at,
  low AS low_temperature, min(ts) FILTER (WHERE temperature = low) AS low_at
FROM days GROUP BY day, station_id, high, low ORDER BY day DESC, station_id ASC NULLS LAST
