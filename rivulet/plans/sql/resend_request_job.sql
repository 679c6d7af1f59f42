WITH l AS (SELECT DISTINCT line_id, conn_id, source_host, string_split(line, ' ') AS parts FROM indexed_lines),
p AS (
  SELECT conn_id,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS value,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS idx
  FROM l
),
h AS (SELECT conn_id, min(source_host) AS source_host FROM l GROUP BY 1),
o AS (
  SELECT conn_id, idx, lag(idx, 1, 0) OVER (PARTITION BY conn_id ORDER BY idx) AS previous
  FROM (SELECT DISTINCT conn_id, idx FROM p WHERE value IS NOT NULL AND idx >= 1)
)
SELECT o.conn_id, h.source_host, previous + 1 AS first_idx, idx - 1 AS last_idx, idx - 1 - previous AS n_missing
FROM o JOIN h USING (conn_id) WHERE idx > previous + 1
