-- channel_interval_sums: reference result in DuckDB SQL over the raw tables.
WITH d AS (
  SELECT DISTINCT line_id, channel, arrival_ts, line,
    CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN CAST(TRY_CAST(line AS INTEGER) AS BIGINT) END AS value
  FROM number_lines
),
m AS (SELECT channel, epoch_us(arrival_ts) // 60000000 AS minute, value FROM d),
b AS (SELECT min(minute) AS lo, max(minute) AS hi FROM m),
g AS (SELECT c.channel, r.minute FROM (SELECT DISTINCT channel FROM m) c, b, range(b.lo, b.hi + 1) r(minute)),
a AS (SELECT channel, minute, count(value) AS n_valid, coalesce(sum(value), 0) AS minute_sum FROM m GROUP BY 1, 2),
f AS (SELECT g.channel, g.minute, coalesce(a.n_valid, 0) AS n_valid, coalesce(a.minute_sum, 0) AS minute_sum
      FROM g LEFT JOIN a USING (channel, minute))
SELECT channel, make_timestamp(minute * 60000000) AS minute_start, n_valid, CAST(minute_sum AS BIGINT) AS minute_sum,
  CAST(sum(minute_sum) OVER (PARTITION BY channel ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sum
FROM f
