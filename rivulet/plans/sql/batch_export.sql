-- batch_export: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, arrival_ts, line FROM number_lines),
b AS (SELECT min(epoch_us(arrival_ts)) // 3600000000 AS o FROM number_lines)
SELECT epoch_us(arrival_ts) // 3600000000 - b.o + 1 AS batch_no, line_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, line
FROM d, b
