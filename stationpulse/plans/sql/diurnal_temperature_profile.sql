-- Reference result of diurnal_temperature_profile, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
)
SELECT station_id, CAST(floor(epoch_us(ts) / 3600000000) % 24 AS INTEGER) AS hour_of_day, count(*) AS readings,
  avg(temperature) AS avg_temperature, count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS days
FROM obs WHERE temperature IS NOT NULL GROUP BY ALL
