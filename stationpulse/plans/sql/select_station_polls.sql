-- Reference result of select_station_polls, in DuckDB SQL over the input tables.
WITH ids AS (
  SELECT DISTINCT unnest(list_filter(list_transform(string_split(stations, ','), lambda s: trim(s, ' ' || chr(9))), lambda s: s <> '')) AS station_id
  FROM station_lists WHERE list_name = 'heat_watch'
)
SELECT poll_id, station_id, polled_at, http_status, payload FROM raw_polls WHERE station_id IN (SELECT station_id FROM ids)
