-- Reference result of configured_stations, in DuckDB SQL over the input tables.
WITH a AS (
  SELECT list_name, list_filter(list_transform(string_split(stations, ','), lambda s: trim(s, ' ' || chr(9))), lambda s: s <> '') AS arr
  FROM station_lists WHERE stations IS NOT NULL
), e AS (SELECT list_name, arr, unnest(generate_series(1, len(arr))) AS i FROM a WHERE len(arr) > 0)
SELECT list_name, arr[i] AS station_id, CAST(min(i) AS INTEGER) AS position FROM e GROUP BY list_name, arr[i]
