-- Reference result of station_warming_trend, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
x AS (SELECT station_id, ts, temperature AS y,
        (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 86400000000.0 AS x FROM obs WHERE temperature IS NOT NULL)
SELECT station_id, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept, count(*) AS readings,
  CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM x GROUP BY station_id HAVING min(ts) < max(ts)
