-- Reference result of geo_grid_hourly_means, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
)
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
  to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, count(*) AS readings, count(DISTINCT station_id) AS stations,
  avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM obs WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
