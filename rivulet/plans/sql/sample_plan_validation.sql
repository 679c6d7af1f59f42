-- sample_plan_validation: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT * FROM sample_plans),
c AS (
  SELECT plan_id, count(*) AS n_versions, any_value(source_table) AS source_table, any_value(k) AS k, any_value(seed) AS seed,
    lower(trim(any_value(mode), ' ' || chr(9) || chr(10) || chr(13))) AS mode, any_value(batch_seconds) AS batch_seconds
  FROM d GROUP BY 1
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
)
SELECT plan_id, reason IS NULL AS valid, CASE WHEN reason IS NULL THEN mode END AS mode, reason FROM r
