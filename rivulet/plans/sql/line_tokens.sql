-- line_tokens: reference result in DuckDB SQL over the raw tables.
WITH w AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM word_lines), t AS (
  SELECT line_id, channel, arrival_ts, line,
    CASE WHEN line IS NULL THEN []
         WHEN rtrim(line, ' ') = '' AND line <> '' THEN []
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM w
)
SELECT line_id, CAST(unnest(range(1, len(toks) + 1)) AS BIGINT) AS pos, unnest(toks) AS word FROM t
