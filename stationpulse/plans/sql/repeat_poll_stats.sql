-- Reference result of repeat_poll_stats, in DuckDB SQL over the input tables.
WITH obs AS (
  SELECT batch_file, landed_at, station_id, temperature, humidity, ts, latitude, longitude
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM readings)
  WHERE ts IS NOT NULL
),
inst AS (
  SELECT station_id, ts, count(*) AS n,
    count(DISTINCT coalesce(CAST(temperature AS VARCHAR), '~') || '|' || coalesce(CAST(humidity AS VARCHAR), '~')) > 1 AS conflict
  FROM obs GROUP BY station_id, ts
)
SELECT station_id, sum(n)::BIGINT AS readings, count(*) AS distinct_instants, (sum(n) - count(*))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE conflict) AS conflicting_instants
FROM inst GROUP BY station_id
