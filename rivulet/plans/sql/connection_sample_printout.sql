-- connection_sample_printout: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, conn_id, source_host, arrival_ts, line FROM indexed_lines),
f AS (SELECT *, string_split(line, ' ') AS parts FROM d),
p AS (
  SELECT *,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS pv,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS pi
  FROM f
),
s AS (
  SELECT line_id, conn_id, source_host, arrival_ts, line,
    CASE WHEN pv IS NULL OR pi IS NULL THEN 'bad' WHEN pi < 1 THEN 'rejected' ELSE 'ok' END AS status,
    CASE WHEN pv IS NOT NULL AND pi IS NOT NULL THEN pv END AS value,
    CASE WHEN pv IS NOT NULL AND pi IS NOT NULL THEN pi END AS idx
  FROM p
),
ok AS (SELECT * FROM s WHERE status = 'ok'), b AS (SELECT min(epoch_us(arrival_ts)) // 10000000 AS o FROM indexed_lines),
k AS (SELECT epoch_us(arrival_ts) // 10000000 - b.o + 1 AS batch_no, * FROM ok, b),
a AS (SELECT *, CAST('0x' || substr(md5('42:slot:' || idx), 1, 13) AS BIGINT) % 10 AS slot FROM k WHERE CAST(CAST('0x' || substr(md5('42:admit:' || idx), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0 < CAST(10 AS DOUBLE) / idx),
w AS (SELECT conn_id, batch_no, slot, max({'i': idx, 'l': line_id, 'v': value}) AS best FROM a GROUP BY 1, 2, 3),
sp AS (SELECT conn_id, min(batch_no) AS lo, max(batch_no) AS hi FROM k GROUP BY 1),
g AS (SELECT sp.conn_id, r.batch_no, t.slot FROM sp, range(sp.lo, sp.hi + 1) r(batch_no), range(0, 10) t(slot)),
held AS (
  SELECT g.conn_id, g.batch_no, g.slot,
    max(w.best) OVER (PARTITION BY g.conn_id, g.slot ORDER BY g.batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM g LEFT JOIN w USING (conn_id, batch_no, slot)
)
SELECT conn_id, batch_no, list(coalesce(best.v, 0) ORDER BY slot) AS sample,
  string_agg(CAST(coalesce(best.v, 0) AS VARCHAR), ' ' ORDER BY slot) AS sample_text
FROM held GROUP BY 1, 2
