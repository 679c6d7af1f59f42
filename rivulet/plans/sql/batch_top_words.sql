-- batch_top_words: reference result in DuckDB SQL over the raw tables.
WITH w AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM word_lines), t AS (
  SELECT line_id, channel, arrival_ts, line,
    CASE WHEN line IS NULL THEN []
         WHEN rtrim(line, ' ') = '' AND line <> '' THEN []
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM w
),
b AS (SELECT min(epoch_us(arrival_ts)) // 1000000 AS o FROM word_lines),
x AS (SELECT epoch_us(arrival_ts) // 1000000 - b.o + 1 AS batch_no, unnest(toks) AS word FROM t, b),
c AS (SELECT batch_no, word, count(*) AS n FROM x GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_no ORDER BY n DESC, word) AS word_rank FROM c)
SELECT batch_no, word_rank, word, n FROM r WHERE word_rank <= 10
