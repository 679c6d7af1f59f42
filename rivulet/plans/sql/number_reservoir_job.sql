-- number_reservoir_job: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM number_lines),
v AS (
  SELECT line_id, channel, arrival_ts, CAST(TRY_CAST(line AS INTEGER) AS BIGINT) AS value
  FROM d WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
),
i AS (SELECT *, row_number() OVER (ORDER BY arrival_ts, line_id) AS idx FROM v), b AS (SELECT min(epoch_us(arrival_ts)) // 10000000 AS o, max(epoch_us(arrival_ts)) // 10000000 AS h FROM number_lines),
a AS (
  SELECT epoch_us(arrival_ts) // 10000000 - b.o + 1 AS batch_no, CASE WHEN idx <= 10 THEN idx - 1 ELSE CAST('0x' || substr(md5('42:slot:' || idx), 1, 13) AS BIGINT) % 10 END AS slot, idx, value, line_id
  FROM i, b WHERE (idx <= 10 OR CAST(CAST('0x' || substr(md5('42:admit:' || idx), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0 < CAST(10 AS DOUBLE) / idx)
),
w AS (SELECT batch_no, slot, max(idx) AS idx FROM a GROUP BY 1, 2),
g AS (SELECT s.batch_no, t.slot FROM b, range(1, b.h - b.o + 2) s(batch_no), range(0, 10) t(slot)),
f AS (
  SELECT g.batch_no, g.slot,
    max(w.idx) OVER (PARTITION BY g.slot ORDER BY g.batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
  FROM g LEFT JOIN w USING (batch_no, slot)
)
SELECT f.batch_no, f.slot, f.idx, i.value, i.line_id FROM f JOIN i USING (idx)
