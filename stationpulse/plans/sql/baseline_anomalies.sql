-- Reference result of baseline_anomalies, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
w AS (
  SELECT station_id, ts, temperature,
    avg(temperature) OVER r AS mean_7d, stddev_pop(temperature) OVER r AS sd_7d, count(temperature) OVER r AS reference_rows
  FROM obs WHERE temperature IS NOT NULL
  WINDOW r AS (PARTITION BY station_id ORDER BY ts RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT station_id, ts AS "timestamp", temperature, mean_7d, sd_7d, (temperature - mean_7d) / sd_7d AS z, reference_rows
FROM w WHERE reference_rows >= 24 AND sd_7d > 0 AND abs(temperature - mean_7d) > 3 * sd_7d
