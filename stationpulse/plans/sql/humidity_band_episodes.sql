-- Reference result of humidity_band_episodes, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
pts AS (SELECT station_id, ts, avg(humidity) AS humidity FROM obs WHERE humidity IS NOT NULL GROUP BY station_id, ts),
s AS (SELECT *, CASE WHEN humidity < 45 THEN 'dry' WHEN humidity > 75 THEN 'humid' ELSE 'ok' END AS side FROM pts),
f AS (SELECT *, CASE WHEN lag(side) OVER w IS DISTINCT FROM side THEN 1 ELSE 0 END AS st
      FROM s WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
g AS (SELECT *, sum(st) OVER (PARTITION BY station_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT station_id, side, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS readings,
  CASE WHEN side = 'dry' THEN min(humidity) ELSE max(humidity) END AS extreme_humidity
FROM g WHERE side <> 'ok' GROUP BY station_id, side, run
