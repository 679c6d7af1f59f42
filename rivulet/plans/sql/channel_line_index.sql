-- channel_line_index: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM number_lines),
v AS (
  SELECT line_id, channel, arrival_ts, CAST(TRY_CAST(line AS INTEGER) AS BIGINT) AS value
  FROM d WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
),
i AS (SELECT *, row_number() OVER (ORDER BY arrival_ts, line_id) AS idx FROM v)
SELECT channel, line_id, value, row_number() OVER (PARTITION BY channel ORDER BY arrival_ts, line_id) AS idx FROM v
