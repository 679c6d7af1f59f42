-- batch_assignment: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, conn_id, arrival_ts FROM indexed_lines),
b AS (SELECT min(epoch_us(arrival_ts)) // 1000000 AS o FROM indexed_lines)
SELECT line_id, conn_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, epoch_us(arrival_ts) // 1000000 - b.o + 1 AS batch_no,
  make_timestamp(epoch_us(arrival_ts) // 1000000 * 1000000) AS batch_start
FROM d, b
