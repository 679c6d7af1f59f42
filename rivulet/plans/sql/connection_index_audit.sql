WITH l AS (SELECT DISTINCT line_id, conn_id, source_host, string_split(line, ' ') AS parts FROM indexed_lines),
p AS (
  SELECT line_id, conn_id, source_host,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS value,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS idx
  FROM l
),
s AS (
  SELECT *, CASE WHEN value IS NULL OR idx IS NULL THEN 'bad' WHEN idx < 1 THEN 'rejected' ELSE 'ok' END AS status FROM p
),
a AS (
  SELECT conn_id, max(source_host) AS source_host,
    count(*) FILTER (status = 'bad') AS n_bad,
    count(*) FILTER (status = 'rejected') AS n_rejected,
    count(*) FILTER (status = 'ok') AS n_parsed,
    min(idx) FILTER (status = 'ok') AS min_idx,
    max(idx) FILTER (status = 'ok') AS max_idx,
    count(DISTINCT idx) FILTER (status = 'ok') AS n_distinct_idx,
    count(*) FILTER (status = 'rejected' AND idx = 0) > 0 AS zero_start
  FROM s GROUP BY conn_id
)
SELECT conn_id, source_host, n_bad, n_rejected, n_parsed, min_idx, max_idx, n_distinct_idx,
  max_idx - min_idx + 1 - n_distinct_idx AS n_missing,
  n_parsed - n_distinct_idx AS n_repeated_idx,
  zero_start,
  coalesce(min_idx = 1 AND max_idx = n_distinct_idx AND n_parsed = n_distinct_idx AND n_rejected = 0, false) AS gap_free
FROM a
