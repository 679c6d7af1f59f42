-- distinct_words_per_batch: reference result in DuckDB SQL over the raw tables.
WITH w AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM word_lines), t AS (
  SELECT line_id, channel, arrival_ts, line,
    CASE WHEN line IS NULL THEN []
         WHEN rtrim(line, ' ') = '' AND line <> '' THEN []
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM w
),
b AS (SELECT min(epoch_us(arrival_ts)) // 1000000 AS o, max(epoch_us(arrival_ts)) // 1000000 AS h FROM word_lines),
l AS (SELECT epoch_us(arrival_ts) // 1000000 - b.o + 1 AS batch_no, toks FROM t, b),
a AS (SELECT batch_no, count(*) AS n_lines FROM l GROUP BY 1),
x AS (SELECT batch_no, unnest(toks) AS word FROM l),
c AS (SELECT batch_no, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM x GROUP BY 1),
g AS (SELECT s.batch_no FROM b, range(1, b.h - b.o + 2) s(batch_no))
SELECT g.batch_no, coalesce(n_lines, 0) AS n_lines, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_words, 0) AS n_words
FROM g LEFT JOIN a USING (batch_no) LEFT JOIN c USING (batch_no)
