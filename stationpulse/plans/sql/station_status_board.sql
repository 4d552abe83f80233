-- Reference result of station_status_board, in DuckDB SQL over the input tables.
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
trail AS (
  SELECT station_id, sum(t_sum) / nullif(sum(t_n), 0) AS avg_temperature_7d,
    sum(h_sum) / nullif(sum(h_n), 0) AS avg_humidity_7d,
    to_timestamp(last_h * 3600 - 167 * 3600) AS window_start, to_timestamp(last_h * 3600 + 3600) AS window_end
  FROM (SELECT *, max(h) OVER (PARTITION BY station_id) AS last_h FROM panes)
  WHERE h >= last_h - 167 GROUP BY station_id, last_h
),
ids AS (
  SELECT DISTINCT trim(s, ' ' || chr(9)) AS station_id
  FROM (SELECT unnest(string_split(stations, ',')) AS s FROM station_lists) WHERE trim(s, ' ' || chr(9)) <> ''
),
latest AS (
  SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY station_id
    ORDER BY ts DESC, landed_at DESC, temperature NULLS LAST, humidity NULLS LAST) = 1
)
SELECT station_id, ts AS last_reading_at, temperature, humidity,
  CASE WHEN temperature >= 40 THEN 'Excessive Heat' WHEN temperature >= 32 THEN 'Heat Advisory'
       WHEN temperature <= -18 THEN 'Extreme Cold Warning' WHEN temperature <= -12 THEN 'Wind Chill Alert' END AS severity,
  temperature - avg_temperature_7d AS temp_vs_7d,
  ((SELECT epoch_us(max(landed_at)) FROM readings) - epoch_us(ts)) / 3600000000.0::DOUBLE AS hours_silent
FROM ids LEFT JOIN latest USING (station_id) LEFT JOIN trail USING (station_id)
