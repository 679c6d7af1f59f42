-- trending_words_job: reference result in DuckDB SQL over the raw tables.
WITH w AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM word_lines), t AS (
  SELECT line_id, channel, arrival_ts, line,
    CASE WHEN line IS NULL THEN []
         WHEN rtrim(line, ' ') = '' AND line <> '' THEN []
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM w
),
x AS (SELECT epoch_us(arrival_ts) AS us, unnest(toks) AS word FROM t),
m AS (
  SELECT unnest(generate_series(min(epoch_us(arrival_ts)) // 60000000 + 1, max(epoch_us(arrival_ts)) // 60000000 + 1)) * 60000000 AS stop
  FROM word_lines
),
u AS (
  SELECT stop, word, count(*) FILTER (WHERE us >= stop - 600000000) AS n, count(*) FILTER (WHERE us < stop - 600000000) AS n_before
  FROM m JOIN x ON us < stop AND us >= stop - 1200000000 GROUP BY 1, 2
),
ranked AS (
  SELECT *, n - n_before AS gain, row_number() OVER (PARTITION BY stop ORDER BY n - n_before DESC, n DESC, word) AS word_rank
  FROM u WHERE n > n_before
)
SELECT make_timestamp(stop) AS minute_end, word_rank, word, n, n_before, gain FROM ranked WHERE word_rank <= 10
