-- channel_summary: reference result in DuckDB SQL over the raw tables.
WITH d AS (
  SELECT DISTINCT line_id, channel, arrival_ts, line,
    CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN CAST(TRY_CAST(line AS INTEGER) AS BIGINT) END AS value
  FROM number_lines
)
SELECT channel, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS arrival_day,
  count(value) AS n_valid, count(*) - count(value) AS n_bad, coalesce(sum(value), 0) AS total,
  min(value) AS min_value, max(value) AS max_value,
  make_timestamp(min(epoch_us(arrival_ts))) AS first_arrival, make_timestamp(max(epoch_us(arrival_ts))) AS last_arrival
FROM d GROUP BY 1, 2
