-- number_parse: reference result in DuckDB SQL over the raw tables.
WITH d AS (
  SELECT DISTINCT line_id, channel, arrival_ts, line,
    CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN CAST(TRY_CAST(line AS INTEGER) AS BIGINT) END AS value
  FROM number_lines
)
SELECT line_id, line, value IS NOT NULL AS valid, value FROM d
