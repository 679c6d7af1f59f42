-- reservoir_merge: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM number_lines),
v AS (
  SELECT line_id, channel, arrival_ts, CAST(TRY_CAST(line AS INTEGER) AS BIGINT) AS value
  FROM d WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
),
i AS (SELECT *, row_number() OVER (ORDER BY arrival_ts, line_id) AS idx FROM v)
SELECT CASE WHEN idx <= 10 THEN idx - 1 ELSE CAST('0x' || substr(md5('42:slot:' || idx), 1, 13) AS BIGINT) % 10 END AS slot, max(idx) AS idx, arg_max(value, idx) AS value, arg_max(line_id, idx) AS line_id
FROM i WHERE (idx <= 10 OR CAST(CAST('0x' || substr(md5('42:admit:' || idx), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0 < CAST(10 AS DOUBLE) / idx) GROUP BY 1
