-- empty_intervals: reference result in DuckDB SQL over the raw tables.
WITH b AS (SELECT min(epoch_us(arrival_ts)) // 10000000 AS o, max(epoch_us(arrival_ts)) // 10000000 AS h FROM number_lines),
n AS (SELECT DISTINCT epoch_us(arrival_ts) // 10000000 - b.o + 1 AS batch_no FROM number_lines, b),
e AS (SELECT s.batch_no, b.o FROM b, range(1, b.h - b.o + 2) s(batch_no) WHERE s.batch_no NOT IN (SELECT batch_no FROM n)),
r AS (SELECT batch_no, o, batch_no - row_number() OVER (ORDER BY batch_no) AS grp FROM e)
SELECT min(batch_no) AS first_batch, max(batch_no) AS last_batch, count(*) AS n_batches,
  make_timestamp((min(batch_no) - 1 + any_value(o)) * 10000000) AS gap_start,
  make_timestamp((max(batch_no) + any_value(o)) * 10000000) AS gap_end
FROM r GROUP BY grp
