-- Reference result of heat_index_daily_max, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
hi AS (SELECT station_id, ts, temperature, CASE WHEN temperature >= 27 AND humidity >= 40 THEN
      -8.784695 + 1.61139411 * temperature + 2.338549 * humidity - 0.14611605 * temperature * humidity
      - 0.012308094 * temperature * temperature - 0.016424828 * humidity * humidity
      + 0.002211732 * temperature * temperature * humidity + 0.00072546 * temperature * humidity * humidity
      - 0.000003582 * temperature * temperature * humidity * humidity END AS heat_index_c FROM obs)
SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings, max(heat_index_c) AS max_heat_index_c,
  max(temperature) AS max_temperature
FROM hi WHERE heat_index_c IS NOT NULL GROUP BY ALL
