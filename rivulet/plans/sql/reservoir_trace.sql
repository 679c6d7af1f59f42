-- reservoir_trace: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM number_lines),
v AS (
  SELECT line_id, channel, arrival_ts, CAST(TRY_CAST(line AS INTEGER) AS BIGINT) AS value
  FROM d WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
),
i AS (SELECT *, row_number() OVER (ORDER BY arrival_ts, line_id) AS idx FROM v),
t AS (SELECT *, CAST(10 AS DOUBLE) / idx AS probability, CAST(CAST('0x' || substr(md5('42:admit:' || idx), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0 AS u FROM i)
SELECT line_id, idx, value, CASE WHEN idx <= 10 THEN 'fill' ELSE 'replace' END AS phase, probability, u,
  (idx <= 10 OR u < probability) AS admitted,
  CASE WHEN idx <= 10 THEN idx - 1 WHEN u < probability THEN CAST('0x' || substr(md5('42:slot:' || idx), 1, 13) AS BIGINT) % 10 END AS slot
FROM t
