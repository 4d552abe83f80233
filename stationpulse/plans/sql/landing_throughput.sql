-- Reference result of landing_throughput, in DuckDB SQL over the input tables.
WITH r AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
SELECT to_timestamp(floor(epoch_us(landed_at) / 60000000) * 60) AS minute_start, count(DISTINCT batch_file) AS files,
  count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS unparsable_rows, count(DISTINCT station_id) AS stations,
  max((epoch_us(landed_at) - epoch_us(ts)) / 1000000.0) AS max_event_lag_seconds
FROM r GROUP BY floor(epoch_us(landed_at) / 60000000)
