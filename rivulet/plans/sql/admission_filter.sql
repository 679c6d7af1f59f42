-- admission_filter: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, conn_id, source_host, arrival_ts, line FROM indexed_lines),
f AS (SELECT *, string_split(line, ' ') AS parts FROM d),
p AS (
  SELECT *,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS pv,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS pi
  FROM f
),
s AS (
  SELECT line_id, conn_id, source_host, arrival_ts, line,
    CASE WHEN pv IS NULL OR pi IS NULL THEN 'bad' WHEN pi < 1 THEN 'rejected' ELSE 'ok' END AS status,
    CASE WHEN pv IS NOT NULL AND pi IS NOT NULL THEN pv END AS value,
    CASE WHEN pv IS NOT NULL AND pi IS NOT NULL THEN pi END AS idx
  FROM p
),
ok AS (SELECT * FROM s WHERE status = 'ok')
SELECT line_id, conn_id, idx, value, CAST(CAST('0x' || substr(md5('42:admit:' || idx), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0 AS u FROM ok WHERE CAST(CAST('0x' || substr(md5('42:admit:' || idx), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0 < CAST(10 AS DOUBLE) / idx
