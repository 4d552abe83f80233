-- Reference result of alerts_from_polls, in DuckDB SQL over the input tables.
WITH p AS (
  SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_obj, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jv FROM raw_polls)
),
f AS (
  SELECT *,
    json_type(j, '$.properties.temperature.value') AS t_type,
    json_extract_string(j, '$.properties.temperature.value') AS t_text,
    json_type(j, '$.properties.relativeHumidity.value') AS h_type,
    json_extract_string(j, '$.properties.relativeHumidity.value') AS h_text,
    json_type(j, '$.properties.temperature.unitCode') AS u_type,
    json_extract_string(j, '$.properties.temperature.unitCode') AS u_text,
    json_type(j, '$.properties.timestamp') AS ts_type,
    json_extract_string(j, '$.properties.timestamp') AS ts_text,
    json_type(j, '$.geometry.coordinates') AS c_type,
    json_type(j, '$.geometry.coordinates[0]') AS c0_type,
    json_extract_string(j, '$.geometry.coordinates[0]') AS c0_text,
    json_type(j, '$.geometry.coordinates[1]') AS c1_type,
    json_extract_string(j, '$.geometry.coordinates[1]') AS c1_text
  FROM p
),
v AS (
  SELECT *, CASE WHEN t_type IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN CAST(t_text AS DOUBLE)
         WHEN t_type = 'VARCHAR' AND (regexp_full_match(t_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              OR regexp_full_match(lower(trim(t_text)), '[+-]?(nan|inf|infinity)'))
         THEN CAST(trim(t_text) AS DOUBLE) END AS t_val, CASE WHEN h_type IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN CAST(h_text AS DOUBLE)
         WHEN h_type = 'VARCHAR' AND (regexp_full_match(h_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              OR regexp_full_match(lower(trim(h_text)), '[+-]?(nan|inf|infinity)'))
         THEN CAST(trim(h_text) AS DOUBLE) END AS h_val,
    CASE WHEN c0_type IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN CAST(c0_text AS DOUBLE) END AS lon_val,
    CASE WHEN c1_type IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN CAST(c1_text AS DOUBLE) END AS lat_val
  FROM f
),
classified AS (
  SELECT *,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'fetch_failed'
         WHEN NOT is_obj THEN 'bad_body'
         WHEN t_type IS NULL OR t_type = 'NULL' OR h_type IS NULL OR h_type = 'NULL'
              OR ts_type IS NULL OR ts_type = 'NULL' THEN 'missing_field'
         WHEN t_val IS NULL OR isnan(t_val) OR isinf(t_val) OR h_val IS NULL OR isnan(h_val) OR isinf(h_val)
              OR c_type = 'NULL' OR (c_type IS NOT NULL AND c_type <> 'ARRAY')
              OR (c0_type IS NOT NULL AND c0_type <> 'NULL' AND c0_type NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT'))
              OR (c1_type IS NOT NULL AND c1_type <> 'NULL' AND c1_type NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT')) THEN 'bad_value'
    END AS reason
  FROM v
),
ids AS (
  SELECT DISTINCT unnest(list_filter(list_transform(string_split(stations, ','), lambda s: trim(s, ' ' || chr(9))), lambda s: s <> '')) AS station_id
  FROM station_lists WHERE list_name = 'default'
),
acc AS (SELECT poll_id, station_id, t_val AS temperature, h_val AS humidity, ts_text AS "timestamp",
  lat_val AS latitude, lon_val AS longitude
FROM classified WHERE reason IS NULL AND station_id IN (SELECT station_id FROM ids)),
obs AS (SELECT * FROM (SELECT poll_id, station_id, temperature, humidity, latitude, longitude,
  CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               AND substr("timestamp", 12, 2) < '24'
          THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                             ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts FROM acc) WHERE ts IS NOT NULL)
SELECT poll_id, station_id, temperature, humidity, ts AS "timestamp", latitude, longitude,
    CASE WHEN temperature >= 40 THEN 'Excessive Heat' WHEN temperature >= 32 THEN 'Heat Advisory'
         WHEN temperature <= -18 THEN 'Extreme Cold Warning' ELSE 'Wind Chill Alert' END AS severity,
    CASE WHEN temperature >= 32 THEN 'Heat advisory threshold (≥32°C)' ELSE 'Wind chill threshold (≤-12°C)' END AS alert_reason,
    CASE WHEN temperature >= 27 AND humidity >= 40 THEN
      -8.784695 + 1.61139411 * temperature + 2.338549 * humidity - 0.14611605 * temperature * humidity
      - 0.012308094 * temperature * temperature - 0.016424828 * humidity * humidity
      + 0.002211732 * temperature * temperature * humidity + 0.00072546 * temperature * humidity * humidity
      - 0.000003582 * temperature * temperature * humidity * humidity END AS heat_index_c
FROM obs WHERE temperature >= 32 OR temperature <= -12
