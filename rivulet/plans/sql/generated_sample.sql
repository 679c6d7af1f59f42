-- generated_sample: reference result in DuckDB SQL over the raw tables.
WITH c AS (
  SELECT *, lower(trim(indexed, ' ' || chr(9) || chr(10) || chr(13))) AS flag,
    CASE WHEN lower(trim(indexed, ' ' || chr(9) || chr(10) || chr(13))) IN ('y', 'yes') THEN 'indexed'
         WHEN lower(trim(indexed, ' ' || chr(9) || chr(10) || chr(13))) IN ('n', 'no') THEN 'sequence' END AS k
  FROM generator_specs
),
r AS (
  SELECT *, CASE
    WHEN k IS NULL THEN 'indexed flag is not y, yes, n or no'
    WHEN NOT coalesce(per_second >= 0, false) THEN 'per_second is negative or missing'
    WHEN NOT coalesce(n_events >= 0, false) THEN 'n_events is negative or missing'
    WHEN start_ts IS NULL THEN 'start_ts is missing'
    WHEN k = 'indexed' AND NOT coalesce(max_value >= 1, false) THEN 'max_value is below 1 or missing'
    WHEN k = 'indexed' AND seed IS NULL THEN 'seed is missing'
  END AS reason FROM c
),
vs AS (SELECT *, CASE WHEN per_second = 0 THEN 10 ELSE per_second END AS rate FROM r WHERE reason IS NULL),
e AS (
  SELECT spec_id, i AS idx,
    CAST('0x' || substr(md5(CAST(seed AS VARCHAR) || ':value:' || i), 1, 13) AS BIGINT) % max_value AS value
  FROM vs, range(1, n_events + 1) t(i) WHERE k = 'indexed'
)
SELECT spec_id, CASE WHEN idx <= 10 THEN idx - 1 ELSE CAST('0x' || substr(md5('42:slot:' || idx), 1, 13) AS BIGINT) % 10 END AS slot, max(idx) AS idx, arg_max(value, idx) AS value
FROM e WHERE (idx <= 10 OR CAST(CAST('0x' || substr(md5('42:admit:' || idx), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0 < CAST(10 AS DOUBLE) / idx) GROUP BY 1, 2
