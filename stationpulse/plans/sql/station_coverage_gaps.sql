-- Reference result of station_coverage_gaps, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
inst AS (SELECT DISTINCT station_id, ts FROM obs),
p AS (SELECT station_id, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS prev, ts FROM inst)
SELECT station_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 3600000000.0 AS gap_hours
FROM p WHERE epoch_us(ts) - epoch_us(prev) > 3 * 3600000000
