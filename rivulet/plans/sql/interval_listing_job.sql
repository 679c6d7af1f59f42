-- interval_listing_job: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, arrival_ts, line FROM number_lines), b AS (SELECT min(epoch_us(arrival_ts)) // 10000000 AS o, max(epoch_us(arrival_ts)) // 10000000 AS h FROM number_lines),
a AS (
  SELECT epoch_us(arrival_ts) // 10000000 - b.o + 1 AS batch_no, list(line ORDER BY arrival_ts, line_id) AS lines
  FROM d, b GROUP BY 1
),
g AS (SELECT s.batch_no, b.o FROM b, range(1, b.h - b.o + 2) s(batch_no)),
f AS (SELECT g.batch_no, g.o, coalesce(a.lines, []) AS lines FROM g LEFT JOIN a USING (batch_no))
SELECT batch_no, make_timestamp((batch_no - 1 + o) * 10000000) AS batch_start, lines, CAST(len(lines) AS BIGINT) AS n_lines,
  CAST(sum(len(lines)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS element_count
FROM f
