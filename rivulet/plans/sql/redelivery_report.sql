-- redelivery_report: reference result in DuckDB SQL over the raw tables.
WITH u AS (
  SELECT 'word_lines' AS source, line_id, arrival_ts FROM word_lines
  UNION ALL SELECT 'number_lines', line_id, arrival_ts FROM number_lines
  UNION ALL SELECT 'indexed_lines', line_id, arrival_ts FROM indexed_lines
)
SELECT source, make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000) AS hour_start, count(*) AS n_rows,
  count(DISTINCT line_id) AS n_lines, count(*) - count(DISTINCT line_id) AS n_repeated
FROM u GROUP BY 1, 2
