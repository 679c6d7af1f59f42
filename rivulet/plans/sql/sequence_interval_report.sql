-- sequence_interval_report: reference result in DuckDB SQL over the raw tables.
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
e AS (SELECT spec_id, v, ((v - 2) * (1000000 // rate)) // 10000000 + 1 AS batch_no FROM vs, range(2, n_events + 2) t(v) WHERE k = 'sequence'),
a AS (SELECT spec_id, batch_no, count(*) AS n, sum(v) AS batch_sum FROM e GROUP BY 1, 2),
g AS (SELECT spec_id, r.batch_no FROM vs, range(1, ((n_events - 1) * (1000000 // rate)) // 10000000 + 2) r(batch_no)
      WHERE k = 'sequence' AND n_events > 0),
f AS (SELECT g.spec_id, g.batch_no, coalesce(n, 0) AS n, coalesce(batch_sum, 0) AS batch_sum FROM g LEFT JOIN a USING (spec_id, batch_no))
SELECT spec_id, batch_no, n, CAST(batch_sum AS BIGINT) AS batch_sum,
  CAST(sum(n) OVER (PARTITION BY spec_id ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS element_count
FROM f
