-- channel_word_count: reference result in DuckDB SQL over the raw tables.
WITH w AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM word_lines), t AS (
  SELECT line_id, channel, arrival_ts, line,
    CASE WHEN line IS NULL THEN []
         WHEN rtrim(line, ' ') = '' AND line <> '' THEN []
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM w
),
x AS (SELECT channel, make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000) AS hour_start, unnest(toks) AS word FROM t)
SELECT channel, hour_start, word, count(*) AS n FROM x GROUP BY 1, 2, 3
