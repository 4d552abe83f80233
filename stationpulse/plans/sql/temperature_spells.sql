-- Reference result of temperature_spells, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
d AS (SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day, max(temperature) AS dmax, min(temperature) AS dmin
      FROM obs WHERE temperature IS NOT NULL GROUP BY ALL),
k AS (SELECT *, CASE WHEN dmax >= 32 THEN 'heat' WHEN dmax <= -12 THEN 'cold' END AS kind FROM d),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id, kind ORDER BY day) AS INTEGER) AS grp
      FROM k WHERE kind IS NOT NULL)
SELECT station_id, kind, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days,
  CASE WHEN kind = 'heat' THEN max(dmax) ELSE min(dmin) END AS peak_temperature
FROM g GROUP BY station_id, kind, grp HAVING count(*) >= 3
