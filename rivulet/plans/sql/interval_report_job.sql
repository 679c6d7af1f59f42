-- interval_report_job: reference result in DuckDB SQL over the raw tables.
WITH d AS (
  SELECT DISTINCT line_id, channel, arrival_ts, line,
    CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN CAST(TRY_CAST(line AS INTEGER) AS BIGINT) END AS value
  FROM number_lines
), b AS (SELECT min(epoch_us(arrival_ts)) // 10000000 AS o, max(epoch_us(arrival_ts)) // 10000000 AS h FROM number_lines),
a AS (
  SELECT epoch_us(arrival_ts) // 10000000 - b.o + 1 AS batch_no, count(value) AS n_valid,
    count(*) - count(value) AS n_bad, coalesce(sum(value), 0) AS batch_sum
  FROM d, b GROUP BY 1
),
g AS (SELECT s.batch_no, b.o FROM b, range(1, b.h - b.o + 2) s(batch_no)),
f AS (SELECT g.batch_no, g.o, coalesce(n_valid, 0) AS n_valid, coalesce(n_bad, 0) AS n_bad, coalesce(batch_sum, 0) AS batch_sum
      FROM g LEFT JOIN a USING (batch_no))
SELECT batch_no, make_timestamp((batch_no - 1 + o) * 10000000) AS batch_start, n_valid, n_bad,
  CAST(batch_sum AS BIGINT) AS batch_sum,
  CAST(sum(n_valid) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS element_count
FROM f
