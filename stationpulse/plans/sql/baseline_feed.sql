-- Reference result of baseline_feed, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
panes AS (
  SELECT station_id, floor(epoch_us(ts) / 3600000000)::BIGINT AS h,
    sum(temperature) AS t_sum, count(temperature) AS t_n, sum(humidity) AS h_sum, count(humidity) AS h_n
  FROM obs GROUP BY ALL
),
latest AS (
  SELECT station_id, t_sum / nullif(t_n, 0) AS avg_temperature_7d, h_sum / nullif(h_n, 0) AS avg_humidity_7d,
    to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 604800) AS window_end
  FROM panes QUALIFY h = max(h) OVER (PARTITION BY station_id)
)
SELECT * FROM latest
ORDER BY window_start DESC, station_id ASC NULLS LAST
