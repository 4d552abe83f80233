-- Reference result of complete_hourly_series, in DuckDB SQL over the input tables.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      AND substr("timestamp", 12, 2) < '24'
    THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM readings
),
once AS (
  SELECT * FROM r
  WHERE station_id IS NOT NULL AND ts IS NOT NULL AND temperature BETWEEN -80 AND 60 AND humidity BETWEEN 0 AND 100
    AND epoch_us(ts) - epoch_us(landed_at) <= 600000000
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY landed_at, temperature, humidity) = 1
),
measured AS (
  SELECT station_id, epoch_us(ts) // 3600000000 AS hour, avg(temperature) AS t, avg(humidity) AS h, count(*) AS n FROM once GROUP BY ALL
),
hours AS (
  SELECT station_id, unnest(range(min(hour), max(hour) + 1)) AS hour FROM measured GROUP BY station_id
),
around AS (
  SELECT a.station_id, a.hour, b.hour AS h0, b.t AS t0, b.h AS u0, b.n, c.hour AS h1, c.t AS t1, c.h AS u1
  FROM hours a ASOF JOIN measured b ON a.station_id = b.station_id AND a.hour >= b.hour
  ASOF JOIN measured c ON a.station_id = c.station_id AND a.hour <= c.hour
)
SELECT station_id, make_timestamptz(hour * 3600000000) AS hour_start,
  CASE WHEN h0 = h1 THEN t0 WHEN h1 - h0 <= 4 THEN t0 + (t1 - t0) * (hour - h0) / (h1 - h0) END AS temperature,
  CASE WHEN h0 = h1 THEN u0 WHEN h1 - h0 <= 4 THEN u0 + (u1 - u0) * (hour - h0) / (h1 - h0) END AS humidity,
  CASE WHEN h0 = h1 THEN n ELSE 0 END AS readings,
  CASE WHEN h0 = h1 THEN 'measured' WHEN h1 - h0 <= 4 THEN 'interpolated' ELSE 'missing' END AS source
FROM around
