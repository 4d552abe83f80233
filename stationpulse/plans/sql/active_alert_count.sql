-- Reference result of active_alert_count, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
crit AS (
  SELECT station_id, temperature, humidity, ts AS "timestamp", latitude, longitude,
    CASE WHEN temperature >= 40 THEN 'Excessive Heat' WHEN temperature >= 32 THEN 'Heat Advisory'
         WHEN temperature <= -18 THEN 'Extreme Cold Warning' ELSE 'Wind Chill Alert' END AS severity,
    CASE WHEN temperature >= 32 THEN 'Heat advisory threshold (≥32°C)' ELSE 'Wind chill threshold (≤-12°C)' END AS alert_reason,
    CASE WHEN temperature >= 27 AND humidity >= 40 THEN
      -8.784695 + 1.61139411 * temperature + 2.338549 * humidity - 0.14611605 * temperature * humidity
      - 0.012308094 * temperature * temperature - 0.016424828 * humidity * humidity
      + 0.002211732 * temperature * temperature * humidity + 0.00072546 * temperature * humidity * humidity
      - 0.000003582 * temperature * temperature * humidity * humidity END AS heat_index_c
  FROM obs WHERE temperature >= 32 OR temperature <= -12
)
SELECT count(*) AS active_alerts FROM crit
