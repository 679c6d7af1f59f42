-- plan_samples: reference result in DuckDB SQL over the raw tables.
WITH pd AS (SELECT DISTINCT * FROM sample_plans),
c AS (
  SELECT plan_id, count(*) AS n_versions, any_value(source_table) AS source_table, any_value(k) AS k, any_value(seed) AS seed,
    lower(trim(any_value(mode), ' ' || chr(9) || chr(10) || chr(13))) AS mode, any_value(batch_seconds) AS batch_seconds
  FROM pd GROUP BY 1
),
r AS (
  SELECT *, CASE
    WHEN n_versions > 1 THEN 'plan_id has conflicting rows'
    WHEN NOT coalesce(source_table IN ('number_lines', 'indexed_lines'), false) THEN 'source_table cannot be sampled'
    WHEN NOT coalesce(k >= 1, false) THEN 'k is below 1 or missing'
    WHEN seed IS NULL THEN 'seed is missing'
    WHEN NOT coalesce(batch_seconds >= 1, false) THEN 'batch_seconds is below 1 or missing'
    WHEN NOT coalesce(mode IN ('uniform', 'nofill', 'recency'), false) THEN 'mode is not uniform, nofill or recency'
  END AS reason FROM c
), d AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM number_lines),
v AS (
  SELECT line_id, channel, arrival_ts, CAST(TRY_CAST(line AS INTEGER) AS BIGINT) AS value
  FROM d WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
),
i AS (SELECT *, row_number() OVER (ORDER BY arrival_ts, line_id) AS idx FROM v), di AS (SELECT DISTINCT line_id, conn_id, source_host, arrival_ts, line FROM indexed_lines),
f AS (SELECT *, string_split(line, ' ') AS parts FROM di),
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
ok AS (SELECT * FROM s WHERE status = 'ok'),
rows AS (
  SELECT 'number_lines' AS source_table, CAST(NULL AS BIGINT) AS conn_id, line_id, value, idx FROM i
  UNION ALL SELECT 'indexed_lines', conn_id, line_id, value, idx FROM ok
),
j AS (
  SELECT r.plan_id, r.k, r.mode, rows.*,
    CAST(CAST('0x' || substr(md5(CAST(r.seed AS VARCHAR) || ':admit:' || rows.idx), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0 AS u,
    CAST('0x' || substr(md5(CAST(r.seed AS VARCHAR) || ':slot:' || rows.idx), 1, 13) AS BIGINT) % r.k AS drawn
  FROM rows JOIN r ON rows.source_table = r.source_table WHERE r.reason IS NULL
),
a AS (
  SELECT *, CASE WHEN mode = 'nofill' THEN drawn WHEN idx <= k THEN idx - 1 ELSE drawn END AS slot FROM j
  WHERE CASE WHEN mode = 'nofill' THEN u < CAST(k AS DOUBLE) / idx
             WHEN mode = 'recency' THEN idx <= k OR u > CAST(k AS DOUBLE) / idx
             ELSE idx <= k OR u < CAST(k AS DOUBLE) / idx END
)
SELECT plan_id, conn_id, slot, max(idx) AS idx, arg_max(value, (idx, line_id)) AS value, arg_max(line_id, (idx, line_id)) AS line_id
FROM a GROUP BY 1, 2, 3
