-- Reference result of station_measurement_history, in DuckDB SQL over the input tables.
WITH p AS (
  SELECT poll_id, station_id, polled_at, payload, json_extract_string(payload, '$.properties.timestamp') AS t
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM raw_polls WHERE http_status = 200)
  WHERE body IS NOT NULL AND json_type(body) = 'OBJECT' AND json_type(body, '$.properties') = 'OBJECT'
    AND json_type(body, '$.properties.timestamp') = 'VARCHAR'
),
m AS (
  SELECT poll_id, station_id, polled_at, name AS measurement, json_extract(payload, '$.properties."' || name || '"') AS member,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND substr(t, 12, 2) < '24'
      THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ) END AS observed_at
  FROM (SELECT *, unnest(json_keys(payload, '$.properties')) AS name FROM p)
),
v AS (
  SELECT *, CASE WHEN json_type(member, '$.unitCode') = 'VARCHAR' THEN member->>'$.unitCode' END AS unit,
    CASE WHEN json_type(member, '$.qualityControl') = 'VARCHAR' THEN member->>'$.qualityControl' END AS quality,
    CASE WHEN json_type(member, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
           OR (json_type(member, '$.value') = 'VARCHAR'
               AND regexp_full_match(member->>'$.value', '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'))
      THEN try_cast(trim(member->>'$.value') AS DOUBLE) END AS value
  FROM m WHERE observed_at IS NOT NULL AND json_type(member) = 'OBJECT'
),
history AS (
  SELECT station_id, observed_at, measurement, CASE WHEN unit = 'wmoUnit:degF' THEN (value - 32) * 5 / 9 ELSE value END AS value,
    CASE WHEN unit = 'wmoUnit:degF' THEN 'wmoUnit:degC' ELSE unit END AS unit, quality,
    count(*) OVER (PARTITION BY station_id, observed_at, measurement) AS polls
  FROM v WHERE value IS NOT NULL AND isfinite(value)
  QUALIFY row_number() OVER (PARTITION BY station_id, observed_at, measurement ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT * FROM history
