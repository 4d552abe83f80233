-- Reference result of quality_screen, in DuckDB SQL over the input tables.
WITH r AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
SELECT batch_file, landed_at, station_id, temperature, humidity, "timestamp", latitude, longitude, issue FROM (
  SELECT *, CASE WHEN station_id IS NULL THEN 'no_station' WHEN ts IS NULL THEN 'bad_time'
    WHEN temperature IS NULL THEN 'no_temperature' WHEN humidity IS NULL THEN 'no_humidity'
    WHEN temperature < -80 OR temperature > 60 THEN 'temperature_range'
    WHEN humidity < 0 OR humidity > 100 THEN 'humidity_range'
    WHEN epoch_us(ts) - epoch_us(landed_at) > 600000000 THEN 'time_ahead' END AS issue
  FROM r) WHERE issue IS NOT NULL
