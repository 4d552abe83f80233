-- Reference result of unconfigured_station_readings, in DuckDB SQL over the input tables.
WITH ids AS (
  SELECT DISTINCT unnest(list_filter(list_transform(string_split(stations, ','), lambda s: trim(s, ' ' || chr(9))), lambda s: s <> '')) AS station_id
  FROM station_lists WHERE list_name = 'all_known'
)
SELECT station_id, count(*) AS readings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM readings WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM ids) GROUP BY station_id
